"""Tests for text formats, scratch storage and restart-safe outputs. Malformed lines are synthetic test data."""

from pathlib import Path
from types import SimpleNamespace

import pytest

import followgraph as fg
from followgraph.errors import MissingSharedDirectoryError
from followgraph.sources import files
from followgraph.sources.files import OwnedFolder
from followgraph.sources.keyed import build_id_filter
from followgraph.sources.parts import Parts, fingerprint
from followgraph.sources.scratch import save, get_checkpoint_root
from followgraph.sources.stages import Stage
from followgraph.sources.versioned import VersionedTable, latest_per_key
from tests.support import Stopped, create_edges_df, sum_plan_metric, collect_sorted_rows


def write_text_file(directory, *lines):
    path = directory / "edges.txt"
    path.write_text("\n".join(lines))
    return str(path)


def test_edge_readers_accept_format_variations(spark, tmp_path):
    path = write_text_file(
        tmp_path, "1,2", "", "1,2 ", "1,2,9", "007,+2\r", "3000000000,-1"
    )
    expected = [(1, 2), (1, 2), (1, 2), (7, 2), (3000000000, -1)]
    assert (
        collect_sorted_rows(fg.read_edges(spark, path))
        == collect_sorted_rows(fg.read_edge_tokens(spark, path))
        == expected
    )


def test_only_token_reader_parses_multiple_edges_per_line(spark, tmp_path):
    path = write_text_file(tmp_path, "1,2 2,3\toops\f3,1")
    assert collect_sorted_rows(fg.read_edge_tokens(spark, path, on_error="drop")) == [
        (1, 2),
        (2, 3),
        (3, 1),
    ]
    assert collect_sorted_rows(fg.read_edges(spark, path, on_error="drop")) == []


@pytest.mark.parametrize(
    "bad_line", ["src,dst", "1", "999999,abc", "999999,9223372036854775808"]
)
def test_every_action_raises_on_malformed_record(spark, tmp_path, bad_line):
    edges = fg.read_edges(spark, write_text_file(tmp_path, "1,2", bad_line))
    for action in (edges.count, edges.collect, fg.edge_count(edges, cap=10).collect):
        with pytest.raises(Exception, match=f"Bad record: {bad_line}"):
            action()


@pytest.mark.parametrize(
    ("label", "line"), [(None, "-1,2,3"), ("2HopPaths", "2HopPaths\t-1,2,3")]
)
def test_paths_round_trip(spark, tmp_path, label, line):
    output_dir = str(tmp_path / "paths")
    fg.write_paths(spark.sql("SELECT 3L AS z, -1L AS x, 2L AS y"), output_dir, label)
    assert collect_sorted_rows(spark.read.text(output_dir)) == [(line,)]
    assert collect_sorted_rows(fg.read_paths(spark, output_dir)) == [(-1, 2, 3)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_table = save(spark.range(3))
    with fg.scratch_scope():
        scoped_table = save(spark.range(5))
        assert Path(scoped_table.folder.path).is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not Path(scoped_table.folder.path).exists()
    assert (outer_table.rows.count(), scoped_table.n_rows) == (3, 5)


def test_checkpoint_root_requires_shared_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingSharedDirectoryError):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_fingerprint_ignores_order_but_not_duplicates_or_direction(spark):
    edge_lists = ["1,2 3,4", "3,4 1,2", "1,2 3,4 3,4 3,4", "2,1 3,4", ""]
    fingerprints = [
        create_edges_df(spark, text).select(fingerprint("src", "dst")).first()[0]
        for text in edge_lists
    ]
    assert fingerprints[0] == fingerprints[1]
    assert len(set(fingerprints)) == 4


def test_uncommitted_part_is_skipped_but_not_deleted(
    spark, tmp_path, stop_before_marker
):
    parts = Parts(spark, str(tmp_path))
    write = spark.range(1).write.parquet
    committed_part = parts.add("a", write)
    stop_before_marker("-b")
    with pytest.raises(Stopped):
        parts.add("b", write)
    assert parts.latest() == committed_part
    assert [parts.add("b", write).attempt, parts.add("a", write).attempt] == [3, 4]
    assert len(list(tmp_path.iterdir())) == 4


def test_stage_with_missing_file_is_rewritten(spark, tmp_path):
    stage = Stage(spark, str(tmp_path), "Table")
    next(
        Path(stage.publish("a", lambda: spark.range(9, numPartitions=3))).glob("part-*")
    ).unlink()
    assert spark.read.parquet(stage.publish("a", lambda: spark.range(9))).count() == 9


def test_versioned_table_upserts_idempotently_and_compacts(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), "id bigint, version int", latest_per_key("id"), fan_in=3
    )
    for version in (0, 1, 1, 2, 0, 2, 3):
        table.commit(
            version,
            spark.range(version, version + 2).selectExpr("id", f"{version} AS version"),
        )
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 3)]
    assert collect_sorted_rows(table.read(before=2)) == [(0, 0), (1, 1), (2, 1)]
    assert table.changes().count() == 6


def test_append_only_table_compacts_and_reads_rows_once_at_every_version(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), "id bigint", fan_in=2)
    for version in range(11):
        table.commit(version, spark.range(version, version + 1, numPartitions=1))
    for before in range(12):
        assert collect_sorted_rows(table.read(before)) == [
            (row_id,) for row_id in range(before)
        ]
    assert len({Path(file_path).parent for file_path in table.read().inputFiles()}) == 3


def test_long_history_needs_few_filesystem_calls_and_expires_superseded_parts(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    (tmp_path / "_begun").mkdir()
    for version in range(10_000):
        (tmp_path / "_begun" / str(version)).touch()
    for version in range(9_999, 10_020):
        table.replace(version, spark.range(version, version + 1, numPartitions=1))
    assert len(list(tmp_path.glob("version-*"))) == 17

    accessed_paths = []
    original_locate = files._locate
    monkeypatch.setattr(
        files,
        "_locate",
        lambda *args: accessed_paths.append(args[1]) or original_locate(*args),
    )
    assert collect_sorted_rows(table.read()) == [(10_019,)]
    assert len(accessed_paths) < 40 and str(tmp_path) not in accessed_paths


def test_id_filter_prunes_sorted_table_scan(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint", sorted_by="id")
    ids = list(range(7, 4_000_000, 300_000))
    table.commit(0, spark.range(4_000_000).selectExpr("id * 999983 % 4000000 AS id"))
    filtered_df = table.read().filter(build_id_filter("id", ids))
    assert collect_sorted_rows(filtered_df) == [(value,) for value in ids]
    assert (
        sum_plan_metric(
            table.read().filter(build_id_filter("id", ids)), "Scan", "numOutputRows"
        )
        < 400_000
    )
