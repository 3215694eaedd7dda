"""CLI tests for the batch jobs, including failures and restarts. The malformed records are synthetic."""

import pytest

from followgraph.cli import main
from followgraph.jobs.merging import MergedEdgeTable
from followgraph.jobs.tables import open_table
from followgraph.sources.text import read_paths
from tests.made_up import DAY, HOUR, START_TIME, write_table
from tests.support import Stopped, collect_sorted_rows

LINES = [
    "src,dst",
    "1,2",
    "1,2",
    "2,3",
    "3,1",
    "3,30000",
    "30000,2",
    "3,62500",
    "100000,1",
]


@pytest.fixture
def source(tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    (input_dir / "edges.csv").write_text("\n".join(LINES))
    return input_dir


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def edge_file(tmp_path):
    write_table(
        tmp_path / "edges.parquet",
        "follow_edges",
        [(1, 2), (2, 3), (3, 1), (3, 9), (9, 2), (9, 2), (None, 4)],
    )
    return tmp_path / "edges.parquet"


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        return main([str(arg) for arg in args]), sorted(capsys.readouterr().out.split())

    return run_cli


def count_attempts(output_dir, stage):
    return 1 + len(list(output_dir.glob(f"_Earlier/{stage}/*")))


@pytest.mark.parametrize(
    ("command", "line"),
    [
        ("two-hop-count", "COUNT:11"),
        ("capped-two-hop", "COUNT:9"),
        ("capped-edge-count", "COUNT:6"),
        ("capped-edge-count --cap none", "COUNT:8"),
        ("triangle-count --strategy broadcast", "DISTINCT_TRIANGLES:2"),
        ("triangle-count --cap 30000", "DISTINCT_TRIANGLES:1"),
    ],
)
def test_job_outputs_result_quarantines_bad_records_and_rejects_rerun(
    spark, run, source, out, command, line
):
    assert run(*command.split(), source, out) == (0, [line])
    assert collect_sorted_rows(spark.read.text(f"{out}/FinalResult")) == [(line,)]
    assert collect_sorted_rows(spark.read.parquet(f"{out}/Quarantine")) == [
        ("edges.csv", "src,dst")
    ]
    assert run(*command.split(), source, out) == (1, [])


def test_failed_run_exits_nonzero_and_can_be_retried(run, source, out):
    assert run("two-hop-count", source / "missing", out) == (1, [])
    assert run("two-hop-count", source, out, "--strict") == (1, [])
    assert run("two-hop-count", source, out) == (0, ["COUNT:11"])


def test_stored_paths_are_reused_only_if_complete_and_current(
    spark, run, source, out, stop_before_marker
):
    expected = (0, ["DISTINCT_TRIANGLES:1", "TRIANGLE_COUNT:5"])
    for stage in ("Intermediate", "FinalResult"):
        stop_before_marker(stage)
        with pytest.raises(Stopped):
            run("closed-path-count", source, out)
    assert run("closed-path-count", source, out) == expected
    assert count_attempts(out, "Intermediate") == 2
    stored_paths = collect_sorted_rows(spark.read.text(f"{out}/Intermediate"))
    assert stored_paths == [("1,2,3",), ("1,2,3",), ("2,3,1",), ("3,1,2",), ("3,1,2",)]
    assert read_paths(spark, f"{out}/Intermediate").count() == 5

    assert run("closed-path-count", source, out, "--cap", 30001) == (
        0,
        ["DISTINCT_TRIANGLES:2", "TRIANGLE_COUNT:8"],
    )
    assert run("closed-path-count", source, out) == expected
    assert count_attempts(out, "Intermediate") == 3
    assert collect_sorted_rows(spark.read.text(f"{out}/Intermediate")) == stored_paths
    assert collect_sorted_rows(spark.read.text(f"{out}/FinalResult")) == [
        (line,) for line in expected[1]
    ]
    (source / "edges.csv").write_text("1,2\n2,3\n3,1")
    assert run("closed-path-count", source, out, "--cap", 30001) == (
        0,
        ["DISTINCT_TRIANGLES:1", "TRIANGLE_COUNT:3"],
    )


def test_edge_load_is_idempotent(spark, run, source, out):
    assert (
        run("load-edge-lines", source / "edges.csv", out)
        == run("load-edge-lines", source, out)
        == (0, [])
    )
    assert count_attempts(out, "Table") == count_attempts(out, "Quarantine") == 1
    assert spark.read.parquet(f"{out}/Table").count() == 8


def test_downstream_job_requires_completed_upstream_stage(
    run, source, out, stop_before_marker
):
    count_args = (
        "sliced-triangle-count",
        out / "Table",
        out / "count",
        "--n-slices",
        1,
    )
    stop_before_marker("Table")
    with pytest.raises(Stopped):
        run("load-edge-tokens", source, out)
    assert run(*count_args) == (1, [])
    assert run("load-edge-tokens", source, out) == (0, [])
    assert run(*count_args) == (0, ["DISTINCT_TRIANGLES:2"])


def test_merged_table_read_spans_all_versions_and_excludes_deleted_edges(
    run, edge_file, out, tmp_path
):
    first_batch = tmp_path / "first.parquet"
    second_batch = tmp_path / "second.parquet"
    write_table(
        first_batch,
        "follow_events",
        [
            (1, 5, 6, "follow", START_TIME, START_TIME),
            (2, 6, 7, "follow", START_TIME, START_TIME),
        ],
    )
    write_table(
        second_batch,
        "follow_events",
        [
            (3, 7, 5, "follow", START_TIME, START_TIME),
            (4, 1, 2, "unfollow", START_TIME, START_TIME),
        ],
    )
    assert run("merge-events", edge_file, out, first_batch, second_batch) == (0, [])
    assert run(
        "sliced-triangle-count", out / "Edges", out / "count", "--n-slices", 1
    ) == (0, ["DISTINCT_TRIANGLES:2"])


def test_ingested_table_read_includes_all_batches(run, source, out):
    for name, text in (("a.txt", "5,6 6,7"), ("later/b.txt", "7,5")):
        (source / name).parent.mkdir(exist_ok=True)
        (source / name).write_text(text)
        assert run("stream-ingest", source, out) == (0, [])
    assert run(
        "sliced-triangle-count", out / "Edges", out / "count", "--n-slices", 1
    ) == (0, ["DISTINCT_TRIANGLES:3"])


def test_files_in_subdirectories_are_not_silently_skipped(run, source, edge_file, out):
    (source / "sub").mkdir()
    (source / "sub" / "more.txt").write_text("7,8 8,9")
    assert run("capped-edge-count", source, out) == (1, [])
    assert run("capped-edge-count", source / "*", out) == (0, ["COUNT:8"])
    assert run("sliced-triangle-count", edge_file.parent, out / "count") == (1, [])


@pytest.mark.parametrize(
    "command", ["capped-edge-count", "two-hop-count", "load-edge-lines"]
)
def test_only_bad_records_are_written_to_scratch(
    run, source, out, saved_sizes, command
):
    assert run(command, source, out)[0] == 0
    assert saved_sizes == [1]


def test_validation_report(spark, run, source, out):
    assert run("validate", source, out) == (0, [])
    assert collect_sorted_rows(spark.read.csv(str(out), header=True)) == [
        ("edges.csv", "8", "0", "0", "0", "1", "false")
    ]


def test_validation_lists_empty_files_and_distinguishes_duplicate_file_names(
    spark, run, tmp_path, out
):
    for day, text in (("day1", "1,2"), ("day2", "")):
        (tmp_path / day).mkdir()
        (tmp_path / day / "a b.txt").write_text(text)
    assert run("validate", tmp_path / "day*", out) == (0, [])
    report = spark.read.csv(str(out), header=True).select(
        "file_name", "n_edges", "is_clean"
    )
    assert collect_sorted_rows(report) == [
        ("day1/a b.txt", "1", "true"),
        ("day2/a b.txt", "0", "true"),
    ]


def test_weekly_refresh_resumes_and_writes_table_for_downstream_jobs(
    spark, run, source, out, stop_before_marker
):
    events_path = out.parent / "events.parquet"
    week = 7 * DAY
    events = [
        (1, 1, 2, "unfollow", START_TIME, START_TIME),
        (2, 1, 2, "follow", START_TIME + HOUR, START_TIME + week),
    ]
    write_table(
        events_path,
        "follow_events",
        [*events, (3, None, 2, "follow", START_TIME, START_TIME + 2 * week)],
    )
    stop_before_marker("Weeks/attempt-00000003")
    with pytest.raises(Stopped):
        run("refresh-triangles", source, events_path, out)
    assert run("refresh-triangles", source, events_path, out) == (
        0,
        ["TRIANGLES_2025-02-24:1", "TRIANGLES_2025-03-03:2"],
    )
    assert run("refresh-triangles", source, events_path, out) == (0, [])
    assert open_table(spark, f"{out}/Edges").count() == 7
    assert collect_sorted_rows(
        MergedEdgeTable(spark, str(out)).quarantined().select("event_id")
    ) == [(3,)]
    write_table(
        events_path,
        "follow_events",
        [*events, (4, 2, 3, "unfollow", START_TIME, START_TIME)],
    )
    assert run("refresh-triangles", source, events_path, out) == (1, [])


def test_small_weekly_batch_scans_edges_once_and_appends_counts(
    spark, run, source, out, saved_sizes, rows_read
):
    (source / "edges.csv").write_text("\n".join(f"{i},{i + 1}" for i in range(5000)))
    events_path = out.parent / "events.parquet"
    next_week = START_TIME + 7 * DAY
    write_table(
        events_path, "follow_events", [(1, 2, 0, "follow", START_TIME, START_TIME)]
    )
    assert run("refresh-triangles", source, events_path, out) == (
        0,
        ["TRIANGLES_2025-02-24:1"],
    )

    saved_sizes.clear()
    n_read = rows_read("Edges", by_anyone=True)
    write_table(
        events_path,
        "follow_events",
        [
            (2, 9, 7, "follow", next_week, next_week),
            (3, 4999, 5000, "unfollow", next_week, next_week),
        ],
    )
    assert run("refresh-triangles", source, events_path, out) == (
        0,
        ["TRIANGLES_2025-03-03:2"],
    )
    assert n_read.value == 5001 and max(saved_sizes) < 10
    assert [
        row[1:] for row in collect_sorted_rows(spark.read.parquet(f"{out}/Counts"))
    ] == [(5001, 5001, 1), (5001, 5002, 2)]


def test_edge_history_supports_point_in_time_queries(spark, run, edge_file, out):
    events_path = out.parent / "events.parquet"
    write_table(
        events_path,
        "follow_events",
        [
            (1, 1, 2, "unfollow", START_TIME, START_TIME),
            (2, 1, 2, "follow", START_TIME + DAY, START_TIME),
        ],
    )
    assert run("history", edge_file, events_path, out) == (0, [])
    for day, n_edges in {"2025-02-28": 5, "2025-03-01": 4, "2025-03-02": 5}.items():
        assert run("edges-as-of", out / "History", day, out / day) == (0, [])
        assert spark.read.parquet(str(out / day)).count() == n_edges


def test_written_paths_can_be_rechecked_against_another_edge_file(
    spark, run, edge_file, source, out
):
    assert run("write-paths", edge_file, out / "paths") == (0, [])
    assert run(
        "recheck-paths", out / "paths", source / "edges.csv", out / "report"
    ) == (0, [])
    report = spark.read.csv(str(out / "report"), header=True, inferSchema=True)
    # Five paths are closed: the three rotations of 1,2,3, plus both copies of the broken path 3,9,2 via edge 2 -> 3.
    assert collect_sorted_rows(
        report.groupBy().sum("n_paths", "n_intact", "n_closed")
    ) == [(8, 3, 5)]


def test_within_budget_selects_largest_cap_or_reports_none_fits(run, edge_file):
    path_count_lines = ["PATHS_UNDER_10:8", "PATHS_UNDER_4:3"]
    selected_cap_lines = [
        "CAP:4",
        "IS_EXACT:False",
        "MAX_PATHS:7",
        "N_PATHS:3",
        "N_TRIANGLES:1",
    ]
    assert run("within-budget", edge_file, "--caps", 4, 10, "--max-paths", 7) == (
        0,
        selected_cap_lines + path_count_lines,
    )
    assert (
        "IS_EXACT:True"
        in run("within-budget", edge_file, "--caps", 4, 10, "--max-paths", 8)[1]
    )
    assert run("within-budget", edge_file, "--caps", 4, 10, "--max-paths", 2) == (
        0,
        ["NO_CAP_FITS_BUDGET:2", *path_count_lines],
    )


def test_renumbering_writes_mapping_and_all_edges(spark, run, edge_file, out):
    assert run("renumber", edge_file, out) == (0, [])
    assert collect_sorted_rows(spark.read.parquet(f"{out}/Mapping")) == [
        (1, 2, 3),
        (2, 4, 0),
        (3, 3, 1),
        (9, 3, 2),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{out}/Edges")) == [
        (0, 1),
        (1, 2),
        (1, 3),
        (2, 0),
        (2, 0),
        (3, 0),
    ]


def test_merge_handles_late_events_duplicate_batches_and_restart(
    spark, run, edge_file, out, tmp_path, stop_before_marker
):
    now = START_TIME + HOUR
    first_batch = tmp_path / "first.parquet"
    second_batch = tmp_path / "second.parquet"
    write_table(
        first_batch,
        "follow_events",
        [(1, 1, 2, "unfollow", now, now), (2, 5, 6, "follow", now, now)],
    )
    late_events = [
        (3, 1, 2, "follow", START_TIME, now),
        (4, 5, 6, "unfollow", START_TIME, now),
        (5, 9, 2, "unfollow", START_TIME, now),
    ]
    write_table(
        second_batch, "follow_events", [*late_events, (6, None, 6, "follow", now, now)]
    )

    stop_before_marker("Edges/version-2")
    with pytest.raises(Stopped):
        run("merge-events", edge_file, out, first_batch, second_batch)
    assert run(
        "merge-events", edge_file, out, first_batch, second_batch, first_batch
    ) == (0, [])
    table = MergedEdgeTable(spark, str(out))
    assert collect_sorted_rows(table.edges().select("src", "dst")) == [
        (2, 3),
        (3, 1),
        (3, 9),
        (5, 6),
    ]
    assert collect_sorted_rows(table.quarantined().select("event_id")) == [(6,)]
    assert len(list(out.glob("Edges/version-*/attempt-*"))) == 4


def test_query_command_writes_parquet(spark, run, odd_dir, out):
    assert run("query", "degrees", odd_dir, out) == (0, [])
    assert spark.read.parquet(str(out)).columns == [
        "vertex",
        "in_degree",
        "out_degree",
        "n_paths",
    ]
