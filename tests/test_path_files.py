"""Test that queries exporting all paths write complete, well-compressed files."""

import gzip
from itertools import permutations

import pytest

from followgraph.plans import paths
from tests.made_up import write_table
from tests.support import generate_random_edges, collect_sorted_rows, short_of_room

ACCOUNTS = range(10**9, 10**9 + 25)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Provide a function that runs a query on a clique, checks compression and returns its rows and file lines."""
    write_table(
        tmp_path / "follow_edges.parquet",
        "follow_edges",
        list(permutations(ACCOUNTS, 2)),
    )
    monkeypatch.setattr(paths, "scratch_path", lambda *_: str(tmp_path / "paths"))

    def run_query(query):
        rows = collect_sorted_rows(query(spark, str(tmp_path)))
        compressed = b"".join(
            path.read_bytes() for path in (tmp_path / "paths").glob("part-*")
        )
        text = gzip.decompress(compressed).decode()
        assert len(compressed) < len(text) / 4
        return rows, sorted(text.splitlines())

    return run_query


def test_labelled_sink_writes_all_paths(run):
    expected = [
        f"2HopPaths\t{x},{y},{z}"
        for x, y in permutations(ACCOUNTS, 2)
        for z in ACCOUNTS
        if z != y
    ]
    assert run(paths.paths_labelled_sink) == ([(line,) for line in expected], expected)


def test_csv_sink_writes_open_paths(run):
    expected = [f"{x},{y},{z}" for x, y, z in permutations(ACCOUNTS, 3)]
    assert run(paths.paths_csv_sink) == ([(line,) for line in expected], expected)


def test_open_paths_are_read_back_as_ids(run):
    expected = list(permutations(ACCOUNTS, 3))
    assert run(paths.open_paths) == (expected, [f"{x},{y},{z}" for x, y, z in expected])


def test_large_graph_open_paths_compress_better_than_gzip_level_1(
    spark, tmp_path, monkeypatch
):
    edges = [(1000 * src, 1000 * dst) for src, dst in generate_random_edges(200, 3000)]
    write_table(tmp_path / "follow_edges.parquet", "follow_edges", edges)
    monkeypatch.setattr(paths, "scratch_path", lambda *_: str(tmp_path / "paths"))
    actual = collect_sorted_rows(paths.open_paths(short_of_room(spark), str(tmp_path)))
    assert actual == sorted(
        (x, y, z) for x, y in edges for middle, z in edges if middle == y and x != z
    )
    compressed_parts = [
        path.read_bytes() for path in (tmp_path / "paths").glob("part-*")
    ]
    assert sum(map(len, compressed_parts)) < 0.97 * sum(
        len(gzip.compress(gzip.decompress(part), 1)) for part in compressed_parts
    )
