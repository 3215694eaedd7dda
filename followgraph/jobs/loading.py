"""Load text files into typed Parquet tables with a single file listing, parse and write.

Loads are idempotent: reloading the same records adds no rows.
"""

from pyspark.sql import DataFrame, SparkSession

from followgraph.functions.records import (
    EDGE_LINES,
    EDGE_TOKENS,
    PATH_LINES,
    RecordFormat,
)
from followgraph.jobs.output import JobOutput

TABLE = "Table"


def _load_table(
    spark: SparkSession,
    path: str,
    output_dir: str,
    record_format: RecordFormat,
    strict: bool,
) -> DataFrame:
    output = JobOutput(spark, output_dir)
    with output.screen(path, record_format, strict) as records:
        table_path = output.stage(TABLE).publish(records.key, lambda: records.rows)
    return spark.read.schema(records.rows.schema).parquet(table_path)


def load_edge_lines(
    spark: SparkSession, input_path: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load a headerless file with one edge per line."""
    return _load_table(spark, input_path, output_dir, EDGE_LINES, strict)


def load_edge_tokens(
    spark: SparkSession, input_path: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load files with any number of edges per line."""
    return _load_table(spark, input_path, output_dir, EDGE_TOKENS, strict)


def load_paths(
    spark: SparkSession, input_path: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Load plain or labelled path files written by previous runs."""
    return _load_table(spark, input_path, output_dir, PATH_LINES, strict)
