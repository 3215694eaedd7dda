"""Queries on two-hop paths and the account pairs they connect."""

from pyspark.sql import DataFrame, SparkSession

from followgraph.functions.records import PATH_LABEL
from followgraph.jobs.counting import PATH_LISTING_CAP
from followgraph.operators import paths, reach
from followgraph.plans.terms import GRAPH, build_graph_ctes
from followgraph.sources.scratch import scratch_path
from followgraph.sources.tables import follow_edges
from followgraph.sources.text import read_paths, write_paths


def _written(paths_df: DataFrame, label: str | None = None) -> str:
    output_dir = scratch_path(paths_df.sparkSession, "paths")
    write_paths(paths_df, output_dir, label, compressed=True)
    return output_dir


def two_hop_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all two-hop paths without enumerating them."""
    return paths.two_hop_count(follow_edges(spark, data_dir))


TWO_HOP_COUNT_SQL = f"WITH {GRAPH} SELECT count(*) AS n_paths FROM paths"


def two_hop_count_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the two-hop paths with all vertices below the id cap."""
    return paths.two_hop_count(follow_edges(spark, data_dir), PATH_LISTING_CAP)


TWO_HOP_COUNT_CAPPED_SQL = f"WITH {build_graph_ctes('follow_edges', 100000)} SELECT count(*) AS n_paths FROM paths"


def two_hop_counts_by_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the two-hop paths through each account."""
    return paths.two_hop_counts_by_vertex(follow_edges(spark, data_dir))


TWO_HOP_COUNTS_BY_VERTEX_SQL = f"""
WITH {GRAPH} SELECT vertex, count(y) AS n_paths FROM degrees LEFT JOIN paths ON y = vertex GROUP BY vertex
"""


def two_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every two-hop path, including round trips."""
    return paths.two_hop_paths(follow_edges(spark, data_dir))


TWO_HOP_PATHS_SQL = f"WITH {GRAPH} SELECT x, y, z FROM paths"


def open_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two-hop paths, excluding round trips, to files for downstream jobs and read them back as ids."""
    return read_paths(spark, _written(paths.open_paths(two_hop_paths(spark, data_dir))))


OPEN_PATHS_SQL = f"WITH {GRAPH} SELECT x, y, z FROM paths WHERE x <> z"


def paths_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two-hop paths, excluding round trips, as x,y,z lines and return the lines."""
    return spark.read.text(
        _written(paths.open_paths(two_hop_paths(spark, data_dir)))
    ).toDF("line")


PATHS_CSV_SINK_SQL = (
    f"WITH {GRAPH} SELECT concat_ws(',', x, y, z) AS line FROM paths WHERE x <> z"
)


def paths_labelled_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every two-hop path as a labelled line, and return the lines."""
    return spark.read.text(_written(two_hop_paths(spark, data_dir), PATH_LABEL)).toDF(
        "line"
    )


PATHS_LABELLED_SINK_SQL = f"WITH {GRAPH} SELECT '2HopPaths' || chr(9) || concat_ws(',', x, y, z) AS line FROM paths"


def closing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each account pair, count the paths an edge between them would close and flag whether it exists."""
    return paths.all_closing_pairs(follow_edges(spark, data_dir))


CLOSING_PAIRS_SQL = f"""
WITH {GRAPH}
SELECT src, dst, coalesce(n, 0) AS n_paths, coalesce(found, false) AS has_edge
FROM (SELECT z AS src, x AS dst, count(*) AS n FROM paths WHERE x <> z GROUP BY ALL)
FULL JOIN (SELECT DISTINCT src, dst, true AS found FROM edges) USING (src, dst)
"""


def longer_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count paths of one to five hops, to assess whether searching for patterns longer than triangles is feasible."""
    return paths.longer_path_counts(follow_edges(spark, data_dir))


LONGER_PATH_COUNTS_SQL = f"""
WITH RECURSIVE {GRAPH},
starting(hops, vertex, n) AS (
    SELECT 0, vertex, 1::HUGEINT FROM degrees
    UNION ALL SELECT hops + 1, src, sum(n) FROM starting JOIN edges ON dst = vertex WHERE hops < 5 GROUP BY hops, src)
SELECT hops::INTEGER AS hops, coalesce(sum(n), 0)::DECIMAL(38, 0) AS n_paths
FROM range(1, 6) lengths(hops) LEFT JOIN starting USING (hops) GROUP BY hops
"""


def two_hop_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that follow each account directly or through one intermediary."""
    return reach.two_hop_audience(follow_edges(spark, data_dir))


TWO_HOP_AUDIENCE_SQL = f"""
WITH {GRAPH}
SELECT vertex, n_followers, count(src) AS n_audience
FROM accounts LEFT JOIN (SELECT src, dst FROM simple UNION SELECT x, z FROM simple_paths) ON dst = vertex
GROUP BY vertex, n_followers
"""


def follow_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five new follows per account, ranked by how many of its followees follow them."""
    return reach.follow_suggestions(follow_edges(spark, data_dir))


FOLLOW_SUGGESTIONS_SQL = f"""
WITH {GRAPH}
SELECT src, (row_number() OVER (PARTITION BY src ORDER BY n_paths DESC, dst))::INTEGER AS place, dst, n_paths
FROM (SELECT x AS src, z AS dst, count(*) AS n_paths FROM simple_paths GROUP BY ALL) ANTI JOIN simple USING (src, dst)
QUALIFY place <= 5
"""


def top_missing_closers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1000 missing edges by the number of triangles each would create."""
    return reach.top_missing_closers(follow_edges(spark, data_dir))


TOP_MISSING_CLOSERS_SQL = f"""
WITH {GRAPH},
best AS (
    FROM (SELECT z AS src, x AS dst, count(*) AS n_new_triangles FROM simple_paths GROUP BY ALL)
    ANTI JOIN simple USING (src, dst) ORDER BY n_new_triangles DESC, src, dst LIMIT 1000)
SELECT (row_number() OVER (ORDER BY n_new_triangles DESC, src, dst))::INTEGER AS place, * FROM best
"""
