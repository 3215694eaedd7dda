"""Tests for input listing counts, scan counts and source file names. The malformed lines are synthetic."""

import pytest
from py4j import clientserver

import followgraph as fg
from followgraph.errors import BadRecordsError, UnsupportedLayoutError
from followgraph.jobs import counting, loading
from followgraph.jobs.tables import open_table
from followgraph.sources.stages import Stage
from followgraph.sources.text import read_lines
from tests.support import collect_sorted_rows

JOBS = {
    loading.load_edge_lines: [(1, 1)] * 3000,
    loading.load_edge_tokens: [(1, 1)] * 3000,
    loading.load_paths: [(1, 1, 3)] * 3000,
    counting.count_two_hop_paths: [("COUNT", 3000**2)],
    counting.count_capped_edges: [("COUNT", 3000)],
}


def _write(directory, contents_by_name):
    for name, text in contents_by_name.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_text(text)
    return str(directory)


def _get_files_listed_count(spark):
    metrics = getattr(spark._jvm, "org.apache.spark.metrics.source.HiveCatalogMetrics")
    return metrics.METRIC_FILES_DISCOVERED().getCount()


def _get_bytes_read(spark):
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


@pytest.mark.parametrize("job", JOBS)
def test_job_lists_and_reads_input_once(spark, tmp_path, job):
    text = f"1,1,3{' ' * 2000}\n" * 30 + "oops\n7,x\noops"
    source = _write(tmp_path / "in", {f"{i}.txt": text for i in range(100)})
    files_listed_before = _get_files_listed_count(spark)
    bytes_read_before = _get_bytes_read(spark)
    result_df = job(spark, source, str(tmp_path / "out"))
    assert 100 <= _get_files_listed_count(spark) - files_listed_before < 150
    assert 1 <= (_get_bytes_read(spark) - bytes_read_before) / (100 * len(text)) < 1.1
    assert collect_sorted_rows(result_df) == JOBS[job]
    bad_records = sorted(
        (f"{i}.txt", record) for i in range(100) for record in ("7,x", "oops", "oops")
    )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/out/Quarantine"))
        == bad_records
    )


def test_no_file_name_is_fetched_from_the_jvm(spark, tmp_path, monkeypatch):
    source = _write(tmp_path, {f"telltale-{i}": "" for i in range(50)})
    responses = []
    original_send = clientserver.ClientServerConnection.send_command

    def send_command_spy(connection, command):
        responses.append(original_send(connection, command))
        return responses[-1]

    monkeypatch.setattr(
        clientserver.ClientServerConnection, "send_command", send_command_spy
    )
    assert read_lines(spark, source, every_file=True).count() == 50
    assert responses and not any("telltale" in response for response in responses)


@pytest.mark.parametrize(
    ("path", "names"),
    [
        ("a b/day1/x+y%.txt", ["x+y%.txt"]),
        ("a b/day1/", ["x+y%.txt", "é.txt"]),
        ("a b/day1/*.txt", ["x+y%.txt", "é.txt"]),
        ("a b/day2", ["hour=3/é.txt", "z"]),
        (
            "a b/day{1,2}",
            ["day1/x+y%.txt", "day1/é.txt", "day2/hour=3/é.txt", "day2/z"],
        ),
    ],
)
@pytest.mark.parametrize("scheme", ["", "file://"])
def test_file_names_are_relative_to_non_glob_base_path(
    spark, tmp_path, scheme, path, names
):
    files = (
        "day1/x+y%.txt",
        "day1/é.txt",
        "day1/_hidden/skipped",
        "day2/hour=3/é.txt",
        "day2/z",
    )
    _write(tmp_path / "a b", dict.fromkeys(files, "1,2"))
    assert collect_sorted_rows(
        read_lines(spark, f"{scheme}{tmp_path}/{path}", every_file=True)
    ) == [(name, line) for name in names for line in ("", "1,2")]


@pytest.mark.parametrize("nested", ["sub/b", "day=1/sub/b", "sub/day=1/b"])
def test_nested_file_raises_error_with_file_name(spark, tmp_path, nested):
    with pytest.raises(UnsupportedLayoutError, match=nested):
        fg.read_edges(spark, _write(tmp_path, {"a": "1,2", nested: "2,3"}))


def test_reads_partitioned_table_and_rejects_mixed_layout(spark, tmp_path):
    spark.range(4).selectExpr("id", "id % 2 AS day").write.partitionBy("day").parquet(
        f"{tmp_path}/table"
    )
    assert collect_sorted_rows(open_table(spark, f"{tmp_path}/table")) == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 1),
    ]
    spark.range(1).write.mode("append").parquet(f"{tmp_path}/table")
    with pytest.raises(UnsupportedLayoutError):
        open_table(spark, f"{tmp_path}/table")


def test_loader_tolerates_cache_eviction_and_leaks_no_cached_rdds(
    spark, tmp_path, monkeypatch
):
    source = _write(tmp_path / "in", {"a": "1,2\noops"})
    original_publish = Stage.publish
    jsc = spark.sparkContext._jsc
    cached_before = set(jsc.getPersistentRDDs())

    def evict_cache_and_publish(*args):
        for rdd_id in jsc.getPersistentRDDs():
            jsc.env().blockManager().master().removeRdd(rdd_id, True)
        return original_publish(*args)

    monkeypatch.setattr(Stage, "publish", evict_cache_and_publish)
    with pytest.raises(BadRecordsError):
        loading.load_edge_lines(spark, source, f"{tmp_path}/out", strict=True)
    assert collect_sorted_rows(
        loading.load_edge_lines(spark, source, f"{tmp_path}/out")
    ) == [(1, 2)]
    assert set(jsc.getPersistentRDDs()) <= cached_before
