"""Tests that streaming jobs match their batch reference results, even after a mid-batch failure."""

import pytest
from pyspark.errors import StreamingQueryException

from followgraph.cli import main
from followgraph.plans import streams
from followgraph.sources.tables import (
    EDGE_SCHEMA,
    EVENT_SCHEMA,
    follow_edges,
    follow_events,
)
from followgraph.streaming.chains import TwoHopChains
from followgraph.streaming.follower_counts import FollowerCounts
from followgraph.streaming.hourly_follows import HourlyFollows
from followgraph.streaming.inbox import watch_parquet_files
from followgraph.streaming.ingest import EdgeIngest
from followgraph.streaming.path_totals import PathTotals
from followgraph.streaming.replay import split_by_arrival, split_by_hash, replay
from followgraph.streaming.triangle_alerts import TriangleAlerts
from followgraph.streaming.triangle_estimate import TriangleEstimate
from tests.made_up import DAY, MICROSECOND, START_TIME, make_cycle_edges, write_table
from tests.promises import Dataset
from tests.support import assert_matches_reference_sql, collect_sorted_rows

FOLLOW_EVENT = (1, 2, 0, "follow", START_TIME, START_TIME)

# Each case is (job class, reference SQL, last table written in a micro-batch).
CASES = [
    (PathTotals, streams.STREAM_TWO_HOP_COUNT_SQL, "Totals"),
    (HourlyFollows, streams.STREAM_HOURLY_FOLLOWS_SQL, "Counts"),
    (TwoHopChains, streams.STREAM_TWO_HOP_CHAINS_SQL, "Follows"),
    (FollowerCounts, streams.STREAM_FOLLOWER_COUNTS_SQL, "Decisions"),
    (TriangleAlerts, streams.STREAM_TRIANGLE_ALERTS_SQL, "Alerts"),
]


@pytest.mark.parametrize(
    ("job_type", "sql", "last_table"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_restart_preserves_exactly_once_results(
    spark, odd_dir, tmp_path, stop_before_marker, job_type, sql, last_table
):
    edges = follow_edges(spark, odd_dir)
    events = follow_events(spark, odd_dir)
    first_batch, second_batch = (
        split_by_hash(edges, 2)
        if job_type is PathTotals
        else split_by_arrival(events, 2)
    )
    static_inputs = [edges] if job_type in (FollowerCounts, TriangleAlerts) else []
    input_dir = str(tmp_path / "inbox")
    job_dir = tmp_path / "job"

    def run_job():
        job = job_type(spark, str(job_dir), *static_inputs)
        job.run(spark.readStream.schema(first_batch.schema).parquet(input_dir))
        return job

    first_batch.write.parquet(input_dir)
    run_job()
    # Clear the checkpoint commit log so Spark replays the first batch even though its output is fully written.
    for commit_file in job_dir.glob("Checkpoints/*/commits/*"):
        commit_file.unlink()
    second_batch.write.mode("append").parquet(input_dir)
    stop_before_marker(f"/{last_table}/")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_job()
    assert_matches_reference_sql(run_job().result().toArrow(), sql, odd_dir)


def test_ingest_picks_up_new_files_and_quarantines_bad_tokens(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    # The malformed tokens are synthetic test data.
    for name, text in (("a.txt", "1,2 1,2 oops 3,3"), ("b.txt", "01,2 2,x 2,1")):
        (input_dir / name).write_text(text)
        assert main(["stream-ingest", str(input_dir), job_dir]) == 0
    job = EdgeIngest(spark, job_dir)
    assert collect_sorted_rows(job.result()) == [(1, 2), (2, 1), (3, 3)]
    assert collect_sorted_rows(job.quarantined()) == [
        ("a.txt", "oops"),
        ("b.txt", "2,x"),
    ]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_quarantine_distinguishes_same_filename_in_different_directories(
    spark, tmp_path
):
    for day in "day 1", "day+2":
        (tmp_path / "in box" / day).mkdir(parents=True)
        # The malformed token is synthetic test data.
        (tmp_path / "in box" / day / "é%.txt").write_text("1,2 oops")
    assert main(["stream-ingest", str(tmp_path / "in box"), str(tmp_path / "job")]) == 0
    job = EdgeIngest(spark, str(tmp_path / "job"))
    assert collect_sorted_rows(job.quarantined()) == [
        ("day 1/é%.txt", "oops"),
        ("day+2/é%.txt", "oops"),
    ]


def test_stream_commands_forward_static_edges_and_options(spark, tmp_path):
    edges_dir = tmp_path / "edges"
    events_dir = tmp_path / "events"
    output_dir = tmp_path / "out"
    for directory, table, rows in (
        (edges_dir, "follow_edges", make_cycle_edges(range(40))),
        (events_dir, "follow_events", [FOLLOW_EVENT]),
    ):
        directory.mkdir()
        write_table(directory / "0.parquet", table, rows)
    assert (
        main(
            [
                "stream-triangle-alerts",
                str(edges_dir),
                str(events_dir),
                f"{output_dir}/alerts",
            ]
        )
        == 0
    )
    alerts = TriangleAlerts(
        spark, f"{output_dir}/alerts", spark.read.parquet(str(edges_dir))
    ).result()
    assert collect_sorted_rows(alerts.drop("seen_at")) == [(0, 1, 2)]
    assert (
        main(
            [
                "stream-triangle-estimate",
                str(edges_dir),
                f"{output_dir}/estimate",
                "--capacity",
                "10",
            ]
        )
        == 0
    )
    assert (
        TriangleEstimate(spark, f"{output_dir}/estimate")
        .result()
        .first()
        .n_sampled_edges
        <= 10
    )


def test_running_job_publishes_after_each_batch(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = PathTotals(spark, str(tmp_path / "job"))
    [query] = job.start(
        watch_parquet_files(spark, str(input_dir), EDGE_SCHEMA),
        every="200 milliseconds",
    )
    published = []
    try:
        for batch_id, edge in enumerate([(1, 2), (2, 1)]):
            write_table(tmp_path / "upload", "follow_edges", [edge])
            (tmp_path / "upload").rename(input_dir / f"{batch_id}.parquet")
            query.processAllAvailable()
            published += collect_sorted_rows(job.result())
    finally:
        query.stop()
    assert published == [(2, 1, 0), (2, 2, 2)]


def test_late_follows_go_to_side_output(spark, tmp_path):
    on_time = (1, 1, 2, "follow", START_TIME, START_TIME + DAY)
    late = (2, 3, 2, "follow", START_TIME, START_TIME + DAY + MICROSECOND)
    write_table(tmp_path / "events.parquet", "follow_events", [on_time, late, late])
    job = HourlyFollows(spark, str(tmp_path / "job"))
    counts = replay(job, [spark.read.parquet(str(tmp_path / "events.parquet"))])
    assert collect_sorted_rows(counts.select("dst", "n_follows")) == [(2, 1)]
    assert collect_sorted_rows(job.late_follows().select("event_id")) == [(2,)]


def test_out_of_order_backlog_in_small_batches_drops_no_follows(
    spark, odd_dir, tmp_path
):
    follow_events(spark, odd_dir).repartition(3).write.parquet(str(tmp_path / "inbox"))
    job = HourlyFollows(spark, str(tmp_path / "job"))
    job.run(
        watch_parquet_files(spark, str(tmp_path / "inbox"), EVENT_SCHEMA, batch_bytes=1)
    )
    assert_matches_reference_sql(
        job.result().toArrow(), streams.STREAM_HOURLY_FOLLOWS_SQL, odd_dir
    )


def _create_micro_batches(spark, directory, *batches):
    for batch_id, events in enumerate(batches):
        write_table(directory / str(batch_id), "follow_events", events)
    return [
        spark.read.parquet(str(directory / str(batch_id)))
        for batch_id in range(len(batches))
    ]


def test_old_follows_are_evicted_and_overdue_follow_goes_to_side_output(
    spark, tmp_path
):
    job = HourlyFollows(spark, str(tmp_path / "job"), max_disorder=DAY)
    state_table = job._recent._follows
    state_table._fan_in = 2
    timestamps = START_TIME, START_TIME + 9 * DAY, START_TIME + 10 * DAY, START_TIME
    batches = (
        [(event_id, 1, 2, "follow", timestamp, timestamp)]
        for event_id, timestamp in enumerate(timestamps)
    )
    assert collect_sorted_rows(
        replay(job, _create_micro_batches(spark, tmp_path, *batches)).select(
            "n_follows"
        )
    ) == [(1,), (1,), (1,)]
    assert collect_sorted_rows(job.overdue_follows().select("event_id")) == [(3,)]
    assert collect_sorted_rows(state_table.read().select("event_id")) == [(1,), (2,)]


@pytest.mark.parametrize(
    ("job_type", "max_disorder", "sql"),
    [
        (HourlyFollows, None, streams.STREAM_HOURLY_FOLLOWS_SQL),
        (TwoHopChains, DAY, streams.STREAM_TWO_HOP_CHAINS_SQL),
    ],
    ids=["unlimited", "limited"],
)
def test_future_dated_event_does_not_drop_follows(
    spark, tmp_path, job_type, max_disorder, sql
):
    on_time_events = [
        (i, i, i + 1, "follow", START_TIME, START_TIME) for i in range(100)
    ]
    future_events = [
        (100, 1, 2, "follow", START_TIME + 365 * DAY, START_TIME + 365 * DAY)
    ]
    write_table(
        tmp_path / "follow_events.parquet",
        "follow_events",
        on_time_events + future_events,
    )
    job = job_type(spark, str(tmp_path / "job"), max_disorder=max_disorder)
    job._recent._follows._fan_in = 2
    result = replay(
        job,
        _create_micro_batches(
            spark, tmp_path, on_time_events[:50], future_events, on_time_events[40:]
        ),
    )
    assert_matches_reference_sql(result.toArrow(), sql, tmp_path, ["follow_events"])
    assert job.overdue_follows().isEmpty()


@pytest.mark.parametrize(
    ("job_type", "table"), [(TriangleAlerts, "Edges"), (FollowerCounts, "Decisions")]
)
def test_batch_of_ten_thousand_accounts_scans_edges_once(
    either_way, tmp_path, rows_read, job_type, table
):
    chain_edges = either_way.range(100_000).selectExpr("id AS src", "id + 1 AS dst")
    closing_events = [
        (i, i + 2, i, "follow", START_TIME, START_TIME) for i in range(0, 100_000, 20)
    ]
    n_read = rows_read(table)
    result = replay(
        job_type(either_way, str(tmp_path / "job"), chain_edges),
        _create_micro_batches(either_way, tmp_path, closing_events),
    )
    assert n_read.value == 100_000 and result.count() == len(closing_events)


def test_estimate_sample_stays_within_capacity_regardless_of_batching(
    spark, data_root, tmp_path
):
    edges = follow_edges(spark, data_root / "sf0.01")
    two_batch_rows, single_batch_rows = (
        collect_sorted_rows(
            replay(
                TriangleEstimate(
                    spark, str(tmp_path / str(n_batches)), capacity=12_000
                ),
                split_by_hash(edges, n_batches),
            )
        )
        for n_batches in (2, 1)
    )
    assert all(
        n_colors > 1 and n_sampled <= 12_000
        for _, n_colors, n_sampled, *_ in two_batch_rows
    )
    assert two_batch_rows[-1][1:] == single_batch_rows[-1][1:]
    *_, estimate, n_sampled_triangles, standard_error = two_batch_rows[-1]
    n_triangles = len(Dataset(data_root / "sf0.01").triangles)
    assert (
        estimate == pytest.approx(n_triangles, rel=0.25)
        and 0 < n_sampled_triangles < estimate
    )
    assert abs(estimate - n_triangles) < 3 * standard_error < n_triangles
