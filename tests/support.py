"""Helpers for building inputs and comparing results."""

import random
import sys
from collections import Counter
from contextlib import suppress
from itertools import permutations
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa

from followgraph import settings
from followgraph.sources.tables import EDGE_SCHEMA, SCHEMAS, literal_table


class Stopped(Exception):
    """Raised by tests to simulate a mid-job interruption."""


def as_configured(spark):
    """Return a new session with the default test settings."""
    return spark.newSession()


def easily_hot(spark):
    """Return a session with a hot-key threshold of only a few rows."""
    session = spark.newSession()
    session.conf.set(settings.GROUP_ROWS, "4")
    return session


def scaled_out(spark):
    """Return an ``easily_hot`` session with broadcast joins disabled and a fractional-hour UTC offset."""
    session = easily_hot(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


def merging(spark):
    """Return a ``scaled_out`` session in which no table is small enough for a hash join."""
    session = scaled_out(spark)
    session.conf.set(settings.TASK_HASH_BYTES, "0")
    return session


def short_of_room(spark, wave_bytes=2**31):
    """Return a session that can broadcast only about 30 rows and batches messages totaling over ``wave_bytes``."""
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES, "4096")
    session.conf.set(settings.WAVE_BYTES, str(wave_bytes))
    return session


def get_shuffle_disk_bytes(spark):
    """Return local disk usage in bytes, keyed by shuffle id."""
    sizes = Counter()
    for local_dir in (
        spark.sparkContext._jsc.env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path.name.split("_")[1]] += path.stat().st_size
    return sizes


def generate_random_edges(n_accounts, n_edges, seed=0):
    """Generate distinct synthetic edges without self-loops."""
    return random.Random(seed).sample(list(permutations(range(n_accounts), 2)), n_edges)


def create_edges_df(spark, edges):
    """Create an edge DataFrame from pairs, or from a string such as ``"1,2 2,3"``."""
    if isinstance(edges, str):
        edges = [tuple(map(int, token.split(","))) for token in edges.split()]
    return literal_table(spark, edges, EDGE_SCHEMA)


def _nulls_first(row):
    return [(value is not None, value) for value in row]


def collect_sorted_rows(frame):
    """Collect a DataFrame as a sorted list of tuples, nulls first."""
    return sorted(map(tuple, frame.collect()), key=_nulls_first)


def final_plan(frame):
    """Execute a DataFrame and return its final physical plan."""
    frame.collect()
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def sum_plan_metric(frame, node_prefix, metric):
    """Execute a DataFrame and sum a SQL metric over the plan nodes whose names start with ``node_prefix``."""

    def iter_metric_values(node):
        if node.nodeName().startswith(node_prefix):
            yield node.metrics().apply(metric).value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_metric_values(node.plan())
        for i in range(node.children().size()):
            yield from iter_metric_values(node.children().apply(i))

    frame.collect()
    plan = frame._jdf.queryExecution().executedPlan()
    return sum(
        iter_metric_values(
            plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
    )


def get_reference_sql(query):
    """Return the DuckDB reference SQL defined in the query's module, or None if there is none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def _kind(arrow_type):
    return (
        f"list of {arrow_type.value_type}"
        if pa.types.is_list(arrow_type)
        else str(arrow_type).split("[")[0]
    )


def assert_matches_reference_sql(
    result: pa.Table, sql: str, data_dir: Path, tables=tuple(SCHEMAS)
):
    """Assert that column names, column types and rows match the result of running ``sql`` in DuckDB."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(sql))
    assert [(f.name, _kind(f.type)) for f in result.schema] == [
        (f.name, _kind(f.type)) for f in expected.schema
    ]
    assert result.num_rows == expected.num_rows
    sorted_tables = (
        sorted((list(row.values()) for row in t.to_pylist()), key=_nulls_first)
        for t in (result, expected)
    )
    for row, expected_row in zip(*sorted_tables):
        for value, expected_value in zip(row, expected_row):
            both_floats = isinstance(value, float) and isinstance(expected_value, float)
            assert (
                isclose(value, expected_value, abs_tol=1e-9)
                if both_floats
                else value == expected_value
            ), (row, expected_row)
