"""Queries on triangles, closed paths and related motifs."""

from pyspark.sql import DataFrame, SparkSession

from followgraph.jobs.analyses import count_triangles_in_slices
from followgraph.operators import closure, motifs
from followgraph.operators import triangles as cycles
from followgraph.plans.terms import GRAPH
from followgraph.sources.scratch import scratch_path
from followgraph.sources.tables import follow_edges


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct follow triangles in the full graph."""
    return cycles.triangle_count(follow_edges(spark, data_dir))


TRIANGLE_COUNT_SQL = f"WITH {GRAPH} SELECT count(*) AS n_triangles FROM triangles"


def triangle_count_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles, using broadcast joins to avoid shuffling paths if the edge table is small enough."""
    return cycles.triangle_count(follow_edges(spark, data_dir), strategy="broadcast")


TRIANGLE_COUNT_BROADCAST_SQL = TRIANGLE_COUNT_SQL


def resumable_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles in four checkpointed slices, so an interrupted run can resume."""
    return count_triangles_in_slices(
        follow_edges(spark, data_dir), scratch_path(spark, "output"), n_slices=4
    )


RESUMABLE_TRIANGLE_COUNT_SQL = f"""
WITH {GRAPH}
SELECT slice_no::INTEGER AS slice_no, count(x) AS n_triangles
FROM range(4) slices(slice_no) LEFT JOIN triangles ON (x % 4 + 4) % 4 = slice_no GROUP BY slice_no
"""


def triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each follow triangle once, smallest id first."""
    return cycles.triangles(follow_edges(spark, data_dir))


TRIANGLES_SQL = f"WITH {GRAPH} SELECT x, y, z FROM triangles"


def triangles_by_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's triangle count and the closure rate of the paths through it."""
    return cycles.triangles_by_vertex(follow_edges(spark, data_dir))


_THROUGH = """
through AS (
    SELECT vertex, n_followers, count(y) AS n_paths, count(src) AS n_triangles
    FROM accounts LEFT JOIN simple_paths ON y = vertex LEFT JOIN simple ON src = z AND dst = x GROUP BY ALL)"""

TRIANGLES_BY_VERTEX_SQL = f"""
WITH {GRAPH}, {_THROUGH}
SELECT vertex, n_paths, n_triangles, n_triangles / nullif(n_paths, 0) AS closure_rate FROM through
"""


def triangles_by_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles that contain each edge."""
    return cycles.triangles_by_edge(follow_edges(spark, data_dir))


TRIANGLES_BY_EDGE_SQL = f"""
WITH {GRAPH}
SELECT src, dst, count(z) AS n_triangles FROM simple LEFT JOIN rotations ON x = src AND y = dst GROUP BY src, dst
"""


def closed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the two-hop paths closed by an edge, including all rotations and duplicates."""
    return cycles.all_closed_paths(follow_edges(spark, data_dir))


CLOSED_PATHS_SQL = f"WITH {GRAPH} SELECT x, y, z FROM closed"


def closed_path_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the closed paths in the full graph without enumerating paths."""
    return cycles.closed_path_count(follow_edges(spark, data_dir))


CLOSED_PATH_COUNT_SQL = f"WITH {GRAPH} SELECT count(*) AS n_closed_paths FROM closed"


def closed_path_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the closed path and triangle counts by accounting for rotations, self-loops and duplicates."""
    return cycles.closed_path_reconciliation(follow_edges(spark, data_dir))


CLOSED_PATH_RECONCILIATION_SQL = f"""
WITH {GRAPH}
SELECT count(*) AS n_closed_paths,
    (SELECT count(*) FROM triangles) AS n_triangles,
    count(*) FILTER (y IN (x, z)) AS from_self_loops,
    count(*) FILTER (y NOT IN (x, z)) - count(DISTINCT (x, y, z)) FILTER (y NOT IN (x, z)) AS from_repeats
FROM closed
"""


def closure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return path closure rates, the observed triangle count and the count expected by chance."""
    return closure.compute_closure_rate(follow_edges(spark, data_dir))


CLOSURE_RATE_SQL = f"""
WITH {GRAPH}
SELECT count(*) AS n_paths,
    (SELECT count(*) FROM triangles) AS n_triangles,
    count(back.src) / nullif(count(*), 0) AS cyclic_rate,
    count(shortcut.src) / nullif(count(*), 0) AS shortcut_rate,
    (SELECT pow(sum(n_followers * n_followees) / sum(n_followers), 3) / 3 FROM accounts) AS expected_triangles
FROM simple_paths
LEFT JOIN simple back ON back.src = z AND back.dst = x
LEFT JOIN simple shortcut ON shortcut.src = x AND shortcut.dst = z
"""


def closure_by_follower_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare path closure rates across accounts bucketed by follower count."""
    return closure.closure_by_follower_band(follow_edges(spark, data_dir))


CLOSURE_BY_FOLLOWER_BAND_SQL = f"""
WITH {GRAPH}, {_THROUGH}
SELECT CASE WHEN n_followers = 0 THEN 0 ELSE pow(2, floor(log2(n_followers)))::BIGINT END AS band,
    count(*) AS n_vertices,
    count(*) FILTER (n_triangles > 0) AS n_in_triangle,
    sum(n_paths)::BIGINT AS n_paths,
    sum(n_triangles)::BIGINT AS n_closed,
    sum(n_triangles) / nullif(sum(n_paths), 0) AS closure_rate
FROM through GROUP BY band
"""


def undirected_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's undirected clustering coefficient, for comparison with other networks."""
    return closure.undirected_clustering(follow_edges(spark, data_dir))


UNDIRECTED_CLUSTERING_SQL = f"""
WITH {GRAPH},
rising AS (SELECT * FROM neighbors WHERE vertex < neighbor),
corners AS (
    SELECT unnest([a.vertex, b.vertex, b.neighbor]) AS vertex
    FROM rising a JOIN rising b ON a.neighbor = b.vertex
    JOIN rising c ON c.vertex = a.vertex AND c.neighbor = b.neighbor)
SELECT vertex, n_neighbors, coalesce(n, 0) AS n_triangles,
    2 * n_triangles / nullif(n_neighbors * (n_neighbors - 1), 0) AS coefficient
FROM (SELECT vertex, count(*) AS n_neighbors FROM neighbors GROUP BY vertex)
LEFT JOIN (SELECT vertex, count(*) AS n FROM corners GROUP BY vertex) USING (vertex)
"""


def triad_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the 13 connected triad types, to compare triangles with the other three-account motifs."""
    return motifs.triad_census(follow_edges(spark, data_dir))


TRIAD_CENSUS_SQL = f"""
WITH {GRAPH},
ties AS (
    SELECT vertex, neighbor, string_agg(arrow, '' ORDER BY arrow) AS arrow
    FROM (SELECT src AS vertex, dst AS neighbor, '>' AS arrow FROM simple UNION ALL SELECT dst, src, '<' FROM simple)
    GROUP BY ALL),
namings AS (
    SELECT ab.arrow AS ab, bc.arrow AS bc, coalesce(ac.arrow, '') AS ac, count(*) AS n
    FROM ties ab JOIN ties bc ON ab.neighbor = bc.vertex AND ab.vertex <> bc.neighbor
    LEFT JOIN ties ac ON ac.vertex = ab.vertex AND ac.neighbor = bc.neighbor
    GROUP BY ALL),
patterns(pattern, ab, bc, ac, n_namings) AS (VALUES
    ('021D', '<', '>', '', 2), ('021U', '>', '<', '', 2), ('021C', '>', '>', '', 1),
    ('111D', '<>', '<', '', 1), ('111U', '<>', '>', '', 1), ('201', '<>', '<>', '', 2),
    ('030T', '>', '>', '>', 1), ('030C', '>', '>', '<', 3),
    ('120D', '<', '>', '<>', 2), ('120U', '>', '<', '<>', 2), ('120C', '>', '>', '<>', 1),
    ('210', '>', '<>', '<>', 1), ('300', '<>', '<>', '<>', 6))
SELECT pattern, coalesce(n, 0) // n_namings AS n_triads FROM patterns LEFT JOIN namings USING (ab, bc, ac)
"""


def four_cycle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the directed cycles of four accounts."""
    return motifs.four_cycle_count(follow_edges(spark, data_dir))


FOUR_CYCLE_COUNT_SQL = f"""
WITH {GRAPH}
SELECT count(*) AS n_cycles FROM simple_paths there JOIN simple_paths back ON back.x = there.z AND back.z = there.x
WHERE there.y <> back.y AND there.x < least(there.y, there.z) AND back.z < back.y
"""
