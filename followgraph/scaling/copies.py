"""Represent duplicate rows as one row with a ``copies`` count, deferring expansion until the final step."""

from pyspark.sql import DataFrame

from followgraph import settings

_MAX_CHUNKS = 1 << 16


def split_copies(df: DataFrame, chunk_size: int) -> DataFrame:
    """Split each row into chunks of about ``chunk_size`` copies; ``skipped`` counts the copies in earlier chunks.

    For very large counts the chunk size grows, which bounds the length of the exploded array.
    """
    value_columns = [name for name in df.columns if name not in ("copies", "skipped")]
    offset = "skipped" if "skipped" in df.columns else "0"
    step = f"greatest({chunk_size}, 1 + copies DIV {_MAX_CHUNKS})"
    chunks = df.selectExpr("*", f"explode(sequence(0L, copies - 1, {step})) AS _start")
    return chunks.selectExpr(
        *value_columns,
        f"least({step}, copies - _start) AS copies",
        f"{offset} + _start AS skipped",
    )


def repartition_copies(df: DataFrame) -> DataFrame:
    """Split heavily duplicated rows into chunks and distribute them across partitions."""
    chunks = split_copies(df, settings.group_rows(df.sparkSession))
    return chunks.repartition(
        settings.shuffle_partitions(df.sparkSession), *chunks.columns
    )


def number_copies(df: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows with a 1-based ``copy_no``. Requires ``copies >= 1``."""
    chunks = split_copies(df, _MAX_CHUNKS)
    numbered = chunks.selectExpr(
        "*", "explode(sequence(skipped + 1, skipped + copies)) AS copy_no"
    )
    return numbered.drop("copies", "skipped")


def expand_copies(df: DataFrame) -> DataFrame:
    """Explode each row into ``copies`` rows. Requires ``copies >= 1``."""
    return number_copies(df).drop("copy_no")
