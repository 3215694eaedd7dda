"""Readers for the Parquet tables in a data folder. Explicit schemas avoid running a schema inference job."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

EDGE_SCHEMA = "src bigint, dst bigint"
EVENT_SCHEMA = "event_id bigint, src bigint, dst bigint, kind string, event_time timestamp, received_at timestamp"

SCHEMAS = {
    "follow_edges": EDGE_SCHEMA,
    "follow_events": EVENT_SCHEMA,
    "edge_lines": "line_id bigint, line_text string",
    "edge_token_lines": "line_id bigint, file_name string, line_text string",
    "path_lines": "line_id bigint, file_name string, line_text string",
    "account_labels": "account_id bigint, in_ring int",
    "cap_candidates": "cap bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def follow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed export of the graph's edges."""
    return read_table(spark, data_dir, "follow_edges")


def follow_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of changes since the export."""
    return read_table(spark, data_dir, "follow_events")


def cap_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained list of candidate id caps."""
    return read_table(spark, data_dir, "cap_candidates")


def read_parquet(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Read the given Parquet folders, or return an empty DataFrame if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else literal_table(spark, [], schema)
    )


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a small DataFrame from literal rows. Unlike ``createDataFrame`` on a list, this needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(row_type)))
    )
