"""Batch queries over the follow and unfollow event log."""

from pyspark.sql import DataFrame, SparkSession

from followgraph.jobs.analyses import write_history
from followgraph.jobs.merging import merge_deliveries
from followgraph.operators import changes
from followgraph.plans.terms import CHANGED_GRAPH, EVENTS, GRAPH
from followgraph.sources.scratch import scratch_path
from followgraph.sources.tables import follow_edges, follow_events
from followgraph.streaming.replay import split_by_arrival


def merge_follow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the event log into the edge table in three batches, handling late and duplicate events."""
    batches = split_by_arrival(follow_events(spark, data_dir), 3)
    return merge_deliveries(
        follow_edges(spark, data_dir), batches, scratch_path(spark, "output")
    )


MERGE_FOLLOW_EVENTS_SQL = (
    f"WITH {CHANGED_GRAPH} SELECT src, dst, followed_at FROM merged"
)


def follow_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validity intervals of each follow (SCD Type 2) to support point-in-time queries."""
    return write_history(
        follow_edges(spark, data_dir),
        follow_events(spark, data_dir),
        scratch_path(spark, "output"),
    )


FOLLOW_HISTORY_SQL = f"""
WITH {GRAPH}, {EVENTS},
states AS (
    SELECT src, dst, event_time, arg_max(kind, event_id) = 'follow' AS present FROM valid GROUP BY ALL
    UNION ALL SELECT src, dst, NULL, true FROM simple),
turns AS (
    FROM states QUALIFY present <> lag(present, 1, false) OVER (PARTITION BY src, dst ORDER BY event_time NULLS FIRST))
SELECT src, dst, ((row_number() OVER pair + 1) // 2)::INTEGER AS period_no, event_time AS valid_from,
    lead(event_time) OVER pair AS valid_to
FROM turns WINDOW pair AS (PARTITION BY src, dst ORDER BY event_time NULLS FIRST) QUALIFY present
"""


def triangle_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the triangles added and removed by the follow and unfollow events."""
    return changes.triangle_changes(
        follow_edges(spark, data_dir), follow_events(spark, data_dir)
    )


TRIANGLE_CHANGES_SQL = f"""
WITH {CHANGED_GRAPH},
later AS (
    SELECT a.src AS x, b.src AS y, c.src AS z
    FROM merged a JOIN merged b ON a.dst = b.src JOIN merged c ON b.dst = c.src AND c.dst = a.src
    WHERE x < y AND x < z)
SELECT x, y, z, 'gained' AS change FROM (FROM later EXCEPT FROM triangles)
UNION ALL SELECT x, y, z, 'lost' FROM (FROM triangles EXCEPT FROM later)
"""


def daily_triangle_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the edges and triangles added by new follows each day."""
    return changes.daily_triangle_growth(
        follow_edges(spark, data_dir), follow_events(spark, data_dir)
    )


DAILY_TRIANGLE_GROWTH_SQL = f"""
WITH {CHANGED_GRAPH}
SELECT event_date, n_new_edges, coalesce(n, 0) AS n_new_triangles,
    ((SELECT count(*) FROM triangles) + sum(coalesce(n, 0)) OVER (ORDER BY event_date))::BIGINT AS n_triangles
FROM (
    SELECT make_timestamp(epoch_us(event_time))::DATE AS event_date, count(*) AS n_new_edges
    FROM new_edges GROUP BY ALL)
LEFT JOIN (
    SELECT make_timestamp(epoch_us(completed_at))::DATE AS event_date, count(*) AS n
    FROM new_triangles GROUP BY ALL) USING (event_date)
"""
