"""Edge and vertex degree queries."""

from pyspark.sql import DataFrame, SparkSession

from followgraph.jobs.analyses import renumber_graph
from followgraph.jobs.counting import EDGE_COUNT_CAP
from followgraph.operators import adjacency, edges, profile
from followgraph.plans.terms import GRAPH
from followgraph.sources.scratch import scratch_path
from followgraph.sources.tables import follow_edges


def cap_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to edges with both endpoints below the id cap, for cheaper runs."""
    return edges.cap_edges(follow_edges(spark, data_dir), EDGE_COUNT_CAP)


CAP_EDGES_SQL = "SELECT src, dst FROM follow_edges WHERE src < 62500 AND dst < 62500"


def edge_count_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges with both endpoints below the id cap."""
    return edges.edge_count(follow_edges(spark, data_dir), EDGE_COUNT_CAP)


EDGE_COUNT_CAPPED_SQL = f"SELECT count(*) AS n_edges FROM ({CAP_EDGES_SQL})"


def edge_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per edge endpoint, so filtering on one id finds all of an account's edges."""
    return edges.edge_endpoints(follow_edges(spark, data_dir))


EDGE_ENDPOINTS_SQL = f"WITH {GRAPH} SELECT vertex, neighbor, direction FROM ends"


def edge_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each distinct edge, since duplicates inflate path counts."""
    return edges.edge_multiplicity(follow_edges(spark, data_dir))


EDGE_MULTIPLICITY_SQL = f"WITH {GRAPH} SELECT src, dst, count(*) AS multiplicity FROM edges GROUP BY src, dst"


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's in-degree, out-degree and the number of two-hop paths through it."""
    return edges.degrees(follow_edges(spark, data_dir)).selectExpr(
        "*", "in_degree * out_degree AS n_paths"
    )


DEGREES_SQL = f"WITH {GRAPH} SELECT vertex, in_degree, out_degree, in_degree * out_degree AS n_paths FROM degrees"


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of accounts that follow each other, with their round-trip counts."""
    return edges.mutual_follows(follow_edges(spark, data_dir))


MUTUAL_FOLLOWS_SQL = f"""
WITH {GRAPH}
SELECT least(x, y) AS low_id, greatest(x, y) AS high_id, count(*) AS n_round_trips
FROM paths WHERE x = z AND x <> y GROUP BY ALL
"""


def adjacency_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's sorted followers and followees, in pages of 1000."""
    return adjacency.adjacency_lists(follow_edges(spark, data_dir))


ADJACENCY_LISTS_SQL = f"""
WITH {GRAPH},
paged AS (
    SELECT *, (row_number() OVER (PARTITION BY vertex, direction ORDER BY neighbor) - 1) // 1000 AS page FROM ends)
SELECT vertex, page::INTEGER AS page_no,
    coalesce(list(neighbor ORDER BY neighbor) FILTER (direction = 'in'), []) AS followers,
    coalesce(list(neighbor ORDER BY neighbor) FILTER (direction = 'out'), []) AS followees
FROM paged GROUP BY vertex, page
"""


def renumber_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the graph with dense ids in descending degree order, and return the id mapping."""
    return renumber_graph(follow_edges(spark, data_dir), scratch_path(spark, "output"))


RENUMBER_VERTICES_SQL = f"""
WITH {GRAPH}
SELECT vertex, in_degree + out_degree AS degree, row_number() OVER (ORDER BY degree DESC, vertex) - 1 AS new_id
FROM degrees
"""


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the edge table: size, id range, rows with nulls, duplicates, self-loops and maximum degrees."""
    return profile.graph_profile(follow_edges(spark, data_dir))


GRAPH_PROFILE_SQL = f"""
WITH {GRAPH}
SELECT (SELECT count(*) FROM follow_edges WHERE src IS NULL OR dst IS NULL) AS n_null_rows,
    (SELECT count(*) FROM edges) AS n_edges,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM edges)) AS n_distinct_edges,
    (SELECT count(*) FROM edges WHERE src = dst) AS n_self_loops,
    count(*) AS n_vertices, min(vertex) AS min_id, max(vertex) AS max_id,
    coalesce(max(in_degree), 0) AS max_in_degree, coalesce(max(out_degree), 0) AS max_out_degree
FROM degrees
"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts with exactly, and at least, each degree to show the graph's skew."""
    return profile.degree_distribution(follow_edges(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {GRAPH}
SELECT DISTINCT direction, degree,
    count(*) OVER (PARTITION BY direction, degree) AS n_vertices,
    count(*) OVER (PARTITION BY direction ORDER BY degree DESC) AS n_at_least
FROM (SELECT 'in' AS direction, in_degree AS degree FROM degrees UNION ALL SELECT 'out', out_degree FROM degrees)
"""


def top_path_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 accounts by two-hop paths through them, with their cumulative share of all paths."""
    return profile.top_path_hubs(follow_edges(spark, data_dir))


TOP_PATH_HUBS_SQL = f"""
WITH {GRAPH}
SELECT (row_number() OVER ranking)::INTEGER AS place, vertex, n_paths,
    sum(n_paths) OVER ranking / sum(n_paths) OVER () AS cumulative_share
FROM (SELECT vertex, in_degree * out_degree AS n_paths FROM degrees) WHERE n_paths > 0
WINDOW ranking AS (ORDER BY n_paths DESC, vertex)
QUALIFY place <= 100
"""
