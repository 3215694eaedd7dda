import os
from pathlib import Path

import pytest

from followgraph.session import get_session
from followgraph.sources import files, scratch
from followgraph.sources.versioned import VersionedTable
from tests import made_up
from tests.support import Stopped, scaled_out


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.buffer.pageSize": "2m",
        "spark.log.level": "ERROR",
    }
    return get_session("followgraph-tests", settings)


@pytest.fixture(params=["broadcast", "scaled_out"])
def either_way(request, spark):
    """Provide a session for each execution strategy: broadcast for small graphs, scaled out for large ones."""
    return spark if request.param == "broadcast" else scaled_out(spark)


@pytest.fixture
def stop_before_marker(monkeypatch):
    """Inject a failure by path substring: the next matching write keeps its data, loses its marker, and raises."""
    fail_patterns, original_touch = [], files.touch

    def touch_or_fail(spark, path):
        if (
            fail_patterns
            and fail_patterns[0] in path
            and Path(path).name.startswith(("_SUCCESS", "_DONE"))
        ):
            fail_patterns.clear()
            Path(path).unlink(missing_ok=True)
            raise Stopped(path)
        original_touch(spark, path)

    monkeypatch.setattr(files, "touch", touch_or_fail)
    return fail_patterns.append


@pytest.fixture
def saved_sizes(monkeypatch):
    """Record the row count of each table written to scratch storage."""
    row_counts, original_saved = [], scratch.Saved

    def record_row_count(df, n_rows, *args):
        row_counts.append(n_rows)
        return original_saved(df, n_rows, *args)

    monkeypatch.setattr(scratch, "Saved", record_row_count)
    return row_counts


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Call with a table name prefix to start counting rows scanned by batches, or by all readers if ``by_anyone``."""
    original_changes = VersionedTable.changes

    def track_reads(table_prefix, by_anyone=False):
        n_rows = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                n_rows.add(len(batch))
                yield batch

        def tracked_changes(table, before=None, since=0, touched=None):
            df = original_changes(table, before, since, touched)
            is_tracked = Path(table._folder).name.startswith(table_prefix) and (
                by_anyone or before is not None
            )
            return df.mapInArrow(count_rows, df.schema) if is_tracked else df

        monkeypatch.setattr(VersionedTable, "changes", tracked_changes)
        return n_rows

    return track_reads


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )
