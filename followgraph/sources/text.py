"""Readers and writers for edge and path files. An input path may be a file, a folder, a glob or a job stage."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    explode,
    expr,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from followgraph.functions.records import (
    EDGE_LINES,
    EDGE_TOKENS,
    PATH_LINES,
    RecordFormat,
    format_path_line,
)
from followgraph.sources.inputs import InputFiles

OnError = Literal["fail", "drop"]

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Gzip is not splittable, so cap the records per file. Compression levels above four only add time.
_GZIP = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": "5000000",
}


def read_lines(spark: SparkSession, path: str, every_file: bool = False) -> DataFrame:
    """Return ``(file_name, line_text)`` for each line of the text files at ``path``.

    ``every_file`` adds a blank line per file so that empty files still appear in reports.
    """
    inputs = InputFiles(spark, path)
    lines = (
        inputs.lines().union(inputs.uris.withColumn("line_text", lit("")))
        if every_file
        else inputs.lines()
    )
    return lines.select(inputs.file_name.alias("file_name"), "line_text")


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the ``line_text`` column as text files that round-trip to the same records."""
    text = col("line_text")
    # Readers strip a byte-order mark at the start of a file. Prefix it with a space to keep it in the record.
    escaped = when(text.startswith(_BYTE_ORDER_MARK), concat(lit(" "), text)).otherwise(
        text
    )
    lines.select(escaped).write.mode(mode).text(path)


def parse(
    lines: DataFrame, record_format: RecordFormat, keep_empty: bool = False
) -> DataFrame:
    """Parse ``line_text`` into one row per ``record``, with its ids. Malformed records have at least one null id.

    With ``keep_empty``, blank lines also produce a row so that their files still appear in reports.
    """
    passthrough_cols = [name for name in lines.columns if name != "line_text"]
    records = lines.select(
        *passthrough_cols, record_format.records(col("line_text")).alias("record")
    )
    # Wrap the regex in a generator so it is evaluated once instead of being inlined into every downstream filter.
    matched = records.withColumn(
        "pieces", explode(array(record_format.pieces(col("record"))))
    )
    trimmed = btrim("record", lit(" \t"))
    if not keep_empty:
        matched = matched.filter(col("pieces").isNotNull() | (trimmed != ""))
    ids = [
        expr(f"try_cast(pieces[{index}] AS bigint) AS {name}")
        for index, name in enumerate(record_format.fields)
    ]
    return matched.select(*passthrough_cols, trimmed.alias("record"), *ids)


def good_records(
    lines: DataFrame, record_format: RecordFormat, on_error: OnError = "drop"
) -> DataFrame:
    """Return the ids of valid records. With ``on_error="fail"``, an action raises when it hits a malformed record."""
    if on_error not in ("fail", "drop"):
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    parsed = parse(lines, record_format)
    if on_error == "drop":
        return parsed.filter(record_format.is_good()).select(*record_format.fields)
    # Validate inside a generator so count() cannot prune the check and later filters cannot be pushed below it.
    error = raise_error(concat(lit("Bad record: "), "record"))
    ids = array(struct(*record_format.fields))
    return parsed.select(inline(when(record_format.is_good(), ids).otherwise(error)))


def bad_records(lines: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Return ``(file_name, record)`` for the malformed records to quarantine."""
    return (
        parse(lines, record_format)
        .filter(~record_format.is_good())
        .select("file_name", "record")
    )


def read_edges(spark: SparkSession, path: str, on_error: OnError = "fail") -> DataFrame:
    """Read ``(src, dst)`` from headerless files with one edge per line. Extra fields are ignored."""
    return good_records(read_lines(spark, path), EDGE_LINES, on_error)


def read_edge_tokens(
    spark: SparkSession, path: str, on_error: OnError = "fail"
) -> DataFrame:
    """Read ``(src, dst)`` from files with any number of whitespace-separated edges per line."""
    return good_records(read_lines(spark, path), EDGE_TOKENS, on_error)


def read_paths(spark: SparkSession, path: str, on_error: OnError = "fail") -> DataFrame:
    """Read ``(x, y, z)`` from plain or labelled path files."""
    return good_records(read_lines(spark, path), PATH_LINES, on_error)


def write_paths(
    paths: DataFrame, path: str, label: str | None = None, compressed: bool = False
) -> None:
    """Write ``x,y,z`` lines to a new folder, prefixed with ``label`` and a tab if a label is given.

    ``compressed`` writes the same lines as gzip files, which Spark decompresses automatically on read.
    """
    paths.select(format_path_line(label)).write.options(
        **(_GZIP if compressed else {})
    ).text(path)
