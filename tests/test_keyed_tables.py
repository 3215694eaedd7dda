"""Test that tables bucketed by ID return the same rows as unbucketed ones and prune reads to a batch's keys."""

import pytest
from pyspark.sql import functions as F

from followgraph import settings
from followgraph.jobs.tables import open_append_only_edge_table, open_table
from followgraph.plans import streams
from followgraph.sources.keyed import MAX_BUCKETS, AffectedIds, n_buckets_for
from followgraph.sources.tables import follow_edges, follow_events, literal_table
from followgraph.sources.versioned import VersionedTable, latest_per_key
from followgraph.streaming.follower_counts import FollowerCounts
from followgraph.streaming.replay import split_by_arrival, replay
from followgraph.streaming.triangle_alerts import TriangleAlerts
from tests.made_up import START_TIME, write_table
from tests.support import (
    assert_matches_reference_sql,
    sum_plan_metric,
    collect_sorted_rows,
)


def _with_bucket_size(spark, n_rows):
    session = spark.newSession()
    session.conf.set(settings.BUCKET_ROWS, str(n_rows))
    return session


def _filter_to_first_bucket(ids, n_buckets):
    return ids.filter(f"xxhash64(id) BETWEEN 0 AND {2**64 // n_buckets - 1}")


def test_bucket_count_scales_with_row_count_up_to_max(spark):
    row_counts = 0, 3_999_999, 4_000_000, 10**9, 10**15
    assert [n_buckets_for(spark, n_rows) for n_rows in row_counts] == [
        1,
        1,
        2,
        256,
        MAX_BUCKETS,
    ]


def test_large_lookups_prune_buckets_and_small_lookups_prune_pages(spark, tmp_path):
    session = _with_bucket_size(spark, 300_000)
    table = VersionedTable(session, str(tmp_path), "id bigint", keyed_by="id")
    table.commit(0, session.range(2_000_000).selectExpr("id * 999983 % 2000000 AS id"))
    assert table.n_buckets() == 8

    first_bucket_ids = _filter_to_first_bucket(session.range(0, 2_000_000, 20), 8)
    assert (
        first_bucket_ids.count() > 10_000
        and first_bucket_ids.exceptAll(
            table.changes(touched=AffectedIds(first_bucket_ids))
        ).isEmpty()
    )
    assert (
        sum_plan_metric(
            table.changes(touched=AffectedIds(first_bucket_ids)).agg(F.sum("id")),
            "Scan",
            "numOutputRows",
        )
        < 260_000
    )

    point_lookup = table.changes(
        touched=AffectedIds(session.range(7, 2_000_000, 700_000))
    )
    assert sum_plan_metric(point_lookup, "Scan", "numOutputRows") < 100_000
    assert collect_sorted_rows(point_lookup) == [(7,), (700_007,), (1_400_007,)]
    assert table.changes(touched=AffectedIds(session.range(0))).isEmpty()


@pytest.mark.parametrize("bucket_rows", [5, 100])
def test_lookup_finds_ids_at_integer_boundaries(spark, tmp_path, bucket_rows):
    session = _with_bucket_size(spark, bucket_rows)
    ids = sorted(
        (sign * 2**bits - (sign > 0),)
        for bits in (0, 30, 31, 32, 53, 63)
        for sign in (1, -1)
    )
    table = VersionedTable(session, str(tmp_path), "id bigint", keyed_by="id")
    table.commit(0, literal_table(session, [*ids, (7,)], "id bigint"))
    assert (
        collect_sorted_rows(
            table.changes(touched=AffectedIds(literal_table(session, ids, "id bigint")))
        )
        == ids
    )


def test_lookup_finds_upserts_across_parts_with_different_bucket_counts(
    spark, tmp_path
):
    session = _with_bucket_size(spark, 500)
    table = VersionedTable(
        session,
        str(tmp_path),
        "id bigint, version int",
        latest_per_key("id"),
        fan_in=2,
        keyed_by="id",
    )
    steps = 1, 2, 3, 5, 7, 11, 13
    for version, step in enumerate(steps):
        table.commit(
            version,
            session.range(-3000, 3000, step, 1).selectExpr(
                "id", f"{version} AS version"
            ),
        )
    assert sorted(table._layout(None).values()) == [1, 4, 16]

    expected = {
        key: version
        for version, step in enumerate(steps)
        for key in range(-3000, 3000, step)
    }
    assert dict(collect_sorted_rows(table.read())) == expected
    for ids in session.range(-3000, 3000, 1001), _filter_to_first_bucket(
        session.range(-3000, 3000), 8
    ):
        actual = dict(
            collect_sorted_rows(
                latest_per_key("id")(
                    table.changes(touched=AffectedIds(ids.selectExpr("int(id)")))
                )
            )
        )
        assert (
            all(actual[key] == expected[key] for (key,) in ids.collect())
            and len(actual) < len(expected) / 3
        )


@pytest.mark.parametrize("bucket_rows", [40_000, 1_000_000])
def test_hot_key_is_written_by_multiple_tasks(spark, tmp_path, bucket_rows):
    session = _with_bucket_size(spark, bucket_rows)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edges = session.range(90_000).selectExpr(
        "id AS src", "IF(id % 3 = 0, 0, id) AS dst"
    )
    open_append_only_edge_table(session, str(tmp_path), keyed_by="dst").commit(0, edges)
    stored_edges = open_table(session, str(tmp_path))
    assert collect_sorted_rows(stored_edges) == collect_sorted_rows(edges)
    rows_per_file = (
        session.read.parquet(*stored_edges.inputFiles())
        .groupBy("_metadata.file_path")
        .count()
    )
    assert rows_per_file.agg(F.max("count")).first()[0] < 20_000


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        (FollowerCounts, streams.STREAM_FOLLOWER_COUNTS_SQL),
        (TriangleAlerts, streams.STREAM_TRIANGLE_ALERTS_SQL),
    ],
    ids=["counts", "alerts"],
)
def test_bucketing_preserves_streaming_results(spark, odd_dir, tmp_path, job_type, sql):
    session = _with_bucket_size(
        spark, 1 + follow_edges(spark, odd_dir).distinct().count() // 12
    )
    job = job_type(session, str(tmp_path), follow_edges(session, odd_dir))
    result = replay(job, split_by_arrival(follow_events(session, odd_dir), 2))
    assert any(tmp_path.glob("*/version-0/*/bucket=*"))
    assert_matches_reference_sql(result.toArrow(), sql, odd_dir)


@pytest.mark.parametrize(
    ("job_type", "table"), [(TriangleAlerts, "Edges"), (FollowerCounts, "Decisions")]
)
def test_large_batch_reads_only_affected_buckets(
    spark, tmp_path, rows_read, job_type, table
):
    session = _with_bucket_size(spark, 20_000)
    # On a very large table, any batch this size skips most buckets. Simulate that with accounts from 1 of 16 buckets.
    accounts = [
        row.id
        for row in _filter_to_first_bucket(session.range(1, 200_000), 16).take(10_000)
    ]
    pairs = list(zip(accounts[::2], accounts[1::2]))
    path_edges = [
        edge for start, end in pairs for edge in ((start, -start), (-start, end))
    ]
    write_table(
        tmp_path / "edges",
        "follow_edges",
        path_edges + [(i, i + 10**6) for i in range(200_000)],
    )
    closing_events = [
        (start, end, start, "follow", START_TIME, START_TIME) for start, end in pairs
    ]
    write_table(tmp_path / "events", "follow_events", closing_events)

    edges, events = (
        session.read.parquet(str(tmp_path / name)) for name in ("edges", "events")
    )
    n_read = rows_read(table)
    result = replay(job_type(session, str(tmp_path / "job"), edges), [events])
    assert 0 < n_read.value < 210_000 / 5 and result.count() == len(pairs)
