"""Streaming jobs, backfilled from the stored tables. Each job is restarted for every input batch."""

from pyspark.sql import DataFrame, SparkSession

from followgraph.plans.terms import (
    CHANGED_GRAPH,
    EVENTS,
    GRAPH,
    TOKEN_RECORDS,
    build_graph_ctes,
)
from followgraph.sources.scratch import scratch_path
from followgraph.sources.tables import follow_edges, follow_events, read_table
from followgraph.streaming.chains import TwoHopChains
from followgraph.streaming.follower_counts import FollowerCounts
from followgraph.streaming.hourly_follows import HourlyFollows
from followgraph.streaming.ingest import EdgeIngest
from followgraph.streaming.path_totals import PathTotals
from followgraph.streaming.replay import (
    split_by_arrival,
    split_by_hash,
    replay,
    replay_lines,
)
from followgraph.streaming.triangle_alerts import TriangleAlerts
from followgraph.streaming.triangle_estimate import TriangleEstimate

N_DELIVERIES = 3


def _event_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_by_arrival(follow_events(spark, data_dir), N_DELIVERIES)


def _edge_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_by_hash(follow_edges(spark, data_dir), N_DELIVERIES)


def stream_edge_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest crawled edge tokens from a text file stream into a typed, deduplicated edge table."""
    batches = split_by_hash(
        read_table(spark, data_dir, "edge_token_lines"), N_DELIVERIES
    )
    return replay_lines(EdgeIngest(spark, scratch_path(spark, "stream")), batches)


STREAM_EDGE_FILE_INGEST_SQL = f"WITH {TOKEN_RECORDS}, {build_graph_ctes('token_records')} SELECT DISTINCT * FROM edges"


def stream_two_hop_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact counts of accounts, edges and two-hop paths as edges arrive."""
    return replay(
        PathTotals(spark, scratch_path(spark, "stream")), _edge_batches(spark, data_dir)
    )


STREAM_TWO_HOP_COUNT_SQL = f"""
WITH {GRAPH}
SELECT count(*) AS n_vertices, (SELECT count(*) FROM edges) AS n_edges, (SELECT count(*) FROM paths) AS n_paths
FROM degrees
"""


def stream_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain follower counts from the stream of follow and unfollow events."""
    job = FollowerCounts(
        spark, scratch_path(spark, "stream"), follow_edges(spark, data_dir)
    )
    return replay(job, _event_batches(spark, data_dir))


STREAM_FOLLOWER_COUNTS_SQL = f"""
WITH {CHANGED_GRAPH}
SELECT dst AS vertex, coalesce(n_now, 0) AS n_followers, coalesce(n_now, 0) - coalesce(n_stored, 0) AS net_change
FROM (SELECT DISTINCT dst FROM valid)
LEFT JOIN (SELECT dst, count(*) AS n_now FROM merged GROUP BY dst) USING (dst)
LEFT JOIN (SELECT dst, count(*) AS n_stored FROM simple GROUP BY dst) USING (dst)
"""


def stream_hourly_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's incoming follow events in hourly windows to expose spikes."""
    return replay(
        HourlyFollows(spark, scratch_path(spark, "stream")),
        _event_batches(spark, data_dir),
    )


STREAM_HOURLY_FOLLOWS_SQL = f"""
WITH {EVENTS}
SELECT dst, to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start, count(*) AS n_follows
FROM timely GROUP BY ALL
"""


def stream_two_hop_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect two-hop paths in the event stream: x follows y, and y follows z within the next hour."""
    return replay(
        TwoHopChains(spark, scratch_path(spark, "stream")),
        _event_batches(spark, data_dir),
    )


STREAM_TWO_HOP_CHAINS_SQL = f"""
WITH {EVENTS}
SELECT a.event_id AS first_event_id, b.event_id AS second_event_id, a.src AS x, a.dst AS y, b.dst AS z
FROM timely a JOIN timely b ON a.dst = b.src
WHERE a.src <> b.dst AND epoch_us(b.event_time) - epoch_us(a.event_time) BETWEEN 0 AND 3600000000
"""


def stream_triangle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per triangle as soon as incoming follow events complete it."""
    job = TriangleAlerts(
        spark, scratch_path(spark, "stream"), follow_edges(spark, data_dir)
    )
    return replay(job, _event_batches(spark, data_dir))


STREAM_TRIANGLE_ALERTS_SQL = (
    f"WITH {CHANGED_GRAPH} SELECT x, y, z, seen_at FROM new_triangles"
)


def stream_triangle_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the triangle count after each batch of an edge stream, using a fixed-size sample."""
    return replay(
        TriangleEstimate(spark, scratch_path(spark, "stream")),
        _edge_batches(spark, data_dir),
    )
