"""Streaming file sources that read a folder recursively, oldest file first, in micro-batches of bounded size."""

from pyspark.sql import DataFrame, SparkSession

from followgraph.settings import MIB
from followgraph.sources import files
from followgraph.sources.inputs import relative_file_name

BATCH_BYTES = 2048 * MIB


def watch_text_files(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return a stream of ``(file_name, line_text)``. File names are relative to ``folder``, as in the batch jobs."""
    text = spark.readStream.option("maxBytesPerTrigger", batch_bytes).text(
        folder, recursiveFileLookup=True
    )
    return text.select(
        relative_file_name(spark, folder, "_metadata.file_path"), "value"
    ).toDF("file_name", "line_text")


def watch_parquet_files(
    spark: SparkSession, folder: str, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Return a stream of Parquet rows with the given schema."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    # Partition discovery already handles column=value folders, and a recursive lookup would lose the partition values.
    return reader.parquet(
        folder, recursiveFileLookup=not files.count(spark, folder, "*=*")
    )
