"""Queries for estimating the cost of a run before starting it."""

from pyspark.sql import DataFrame, SparkSession

from followgraph.jobs.analyses import count_within_budget, report_counts
from followgraph.operators import sizing
from followgraph.operators.edges import as_edges
from followgraph.operators.ties import LOW_DEGREE_THRESHOLD
from followgraph.plans.terms import CAPS, GRAPH
from followgraph.scaling.levels import collect_caps
from followgraph.sources.tables import cap_candidates, follow_edges

BUDGET_PATHS_PER_EDGE = 5


def count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the total counts of edges, two-hop paths and closed paths."""
    return report_counts(follow_edges(spark, data_dir))


COUNT_REPORT_SQL = f"""
WITH {GRAPH}
SELECT 'edges' AS name, count(*) AS value FROM edges
UNION ALL SELECT 'paths', count(*) FROM paths
UNION ALL SELECT 'closed_paths', count(*) FROM closed
"""


def cap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts, edges and two-hop paths for every candidate cap in one run."""
    return sizing.cap_sweep(
        follow_edges(spark, data_dir), collect_caps(cap_candidates(spark, data_dir))
    )


_SWEEP = """
sweep AS (
    SELECT cap, count(vertex) AS n_vertices, sum(n_out)::BIGINT AS n_edges, sum(n_in * n_out)::BIGINT AS n_paths
    FROM (
        SELECT cap, vertex, count(*) FILTER (direction = 'in') AS n_in, count(*) FILTER (direction = 'out') AS n_out
        FROM caps LEFT JOIN ends ON greatest(vertex, neighbor) < cap GROUP BY cap, vertex)
    GROUP BY cap)"""

CAP_SWEEP_SQL = f"WITH {GRAPH}, {CAPS}, {_SWEEP} SELECT cap, n_vertices, n_edges, n_paths FROM sweep"


def triangle_count_within_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count triangles for the largest candidate cap whose path count is at most five times the total edge count."""
    edges = follow_edges(spark, data_dir)
    caps = collect_caps(cap_candidates(spark, data_dir))
    return count_within_budget(
        edges, caps, BUDGET_PATHS_PER_EDGE * as_edges(edges).count()
    )


TRIANGLE_COUNT_WITHIN_BUDGET_SQL = f"""
WITH {GRAPH}, {CAPS}, {_SWEEP}
SELECT cap, 5 * n AS max_paths, n_edges = n AS is_exact, n_paths,
    (SELECT count(*) FROM triangles WHERE greatest(x, y, z) < cap) AS n_triangles
FROM sweep JOIN (SELECT count(*) AS n FROM edges) ON n_paths <= 5 * n
ORDER BY cap DESC LIMIT 1
"""


def largest_cap_within_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact largest cap for budgets of 1% to 50% of all paths, avoiding manual tuning."""
    return sizing.largest_cap_within_budget(follow_edges(spark, data_dir))


LARGEST_CAP_WITHIN_BUDGET_SQL = f"""
WITH {GRAPH},
growth AS (
    SELECT greatest(x, y, z) AS cap, count(*) AS n, sum(n) OVER (ORDER BY cap) AS so_far, sum(n) OVER () AS total
    FROM paths GROUP BY cap)
SELECT budget_percent, (total * budget_percent // 100)::BIGINT AS max_paths, cap,
    (SELECT count(*) FROM edges WHERE greatest(src, dst) < cap) AS n_edges, (so_far - n)::BIGINT AS n_paths
FROM (VALUES (1), (5), (10), (25), (50)) budgets(budget_percent)
JOIN growth ON total * budget_percent // 100 BETWEEN so_far - n AND so_far - 1
"""


def triangle_cap_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of triangles retained by each candidate cap."""
    return sizing.triangle_cap_curve(
        follow_edges(spark, data_dir), collect_caps(cap_candidates(spark, data_dir))
    )


TRIANGLE_CAP_CURVE_SQL = f"""
WITH {GRAPH}, {CAPS}
SELECT cap, count(x) AS n_triangles, count(x) / (SELECT nullif(count(*), 0) FROM triangles) AS share
FROM caps LEFT JOIN triangles ON greatest(x, y, z) < cap GROUP BY cap
"""


def triangle_search_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many paths an exact triangle count would check, without running it."""
    return sizing.triangle_search_cost(follow_edges(spark, data_dir))


TRIANGLE_SEARCH_COST_SQL = f"""
WITH {GRAPH},
ranks AS (
    SELECT vertex, row_number() OVER (ORDER BY greatest(count(*), {LOW_DEGREE_THRESHOLD}), vertex DESC) AS rank
    FROM ends WHERE vertex <> neighbor GROUP BY vertex),
wedges AS (
    SELECT count(*) AS n
    FROM simple_paths JOIN ranks a ON a.vertex = x JOIN ranks b ON b.vertex = y JOIN ranks c ON c.vertex = z
    WHERE b.rank < least(a.rank, c.rank) GROUP BY y)
SELECT (SELECT count(*) FROM simple) AS n_edges, (SELECT count(*) FROM simple_paths) AS n_paths,
    coalesce(sum(n), 0)::BIGINT AS n_wedges, coalesce(max(n), 0) AS max_wedges
FROM wedges
"""


def hub_removal_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate removing high-degree accounts as an alternative to an id cap."""
    return sizing.hub_removal_sweep(follow_edges(spark, data_dir))


HUB_REMOVAL_SWEEP_SQL = f"""
WITH {GRAPH},
limits AS (SELECT unnest([10, 30, 100, 1000, 10000])::BIGINT AS max_degree),
small AS (SELECT max_degree AS k, vertex FROM limits JOIN accounts ON n_followers + n_followees <= max_degree),
kept AS (SELECT a.k, src, dst FROM simple JOIN small a ON a.vertex = src JOIN small b ON b.vertex = dst AND b.k = a.k),
kept_paths AS (
    SELECT a.k, count(*) AS n, count(c.k) AS n_closed
    FROM kept a JOIN kept b ON b.k = a.k AND b.src = a.dst AND b.dst <> a.src
    LEFT JOIN kept c ON c.k = a.k AND c.src = b.dst AND c.dst = a.src GROUP BY a.k)
SELECT max_degree,
    (SELECT count(*) FROM accounts WHERE n_followers + n_followees > max_degree) AS n_removed,
    (SELECT count(*) FROM kept WHERE k = max_degree) AS n_edges,
    coalesce(n, 0) AS n_paths, coalesce(n_closed, 0) // 3 AS n_triangles
FROM limits LEFT JOIN kept_paths ON k = max_degree
"""
