"""Validation of raw crawls and path files. Text inputs are DataFrames of ``(file_name, line_text)``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from followgraph.functions.records import EDGE_TOKENS, PATH_LINES, RecordFormat
from followgraph.operators.edges import as_edges
from followgraph.scaling.joins import Joins
from followgraph.sources.scratch import save
from followgraph.sources.text import parse

_INT32_MIN, _INT32_MAX = -(2**31), 2**31 - 1


def edge_file_validation(
    lines: DataFrame, record_format: RecordFormat = EDGE_TOKENS
) -> DataFrame:
    """Count each file's edges, self-loops, edges with ids outside the int32 range, and malformed records by cause."""
    records = parse(
        lines.select("file_name", "line_text"), record_format, keep_empty=True
    )
    validated = records.withColumn("good", record_format.is_good()).withColumn(
        "bad", expr("record <> '' AND NOT good")
    )
    overflows_int32 = (
        f"least(src, dst) < {_INT32_MIN} OR greatest(src, dst) > {_INT32_MAX}"
    )
    return validated.groupBy("file_name").agg(
        expr("count_if(good) AS n_edges"),
        expr("count_if(src = dst) AS n_self_loops"),
        expr(f"count_if(good AND ({overflows_int32})) AS n_wide"),
        expr("count_if(bad AND NOT contains(record, ',')) AS n_no_comma"),
        expr("count_if(bad AND contains(record, ',')) AS n_bad_id"),
        expr("NOT bool_or(bad) AS is_clean"),
    )


def crawl_diff(
    first: DataFrame, second: DataFrame, names: tuple[str, str] = ("first", "second")
) -> DataFrame:
    """Return the deduplicated symmetric difference of two edge tables as ``(src, dst, only_in)``."""
    tagged = (
        as_edges(first)
        .selectExpr("*", "true AS is_first")
        .union(as_edges(second).selectExpr("*", "false"))
    )
    membership = tagged.groupBy("src", "dst").agg(
        expr("bool_or(is_first) AS in_first"),
        expr("bool_or(NOT is_first) AS in_second"),
    )
    only_in = when(col("in_first"), names[0]).otherwise(names[1]).alias("only_in")
    return membership.filter("in_first <> in_second").select("src", "dst", only_in)


def stored_paths_recheck(path_lines: DataFrame, edges: DataFrame) -> DataFrame:
    """Count each file's paths, paths whose two edges still exist, and paths that have a closing edge."""
    records = parse(
        path_lines.select("file_name", "line_text"), PATH_LINES, keep_empty=True
    )
    # Grouping duplicates also collapses all lines without a valid path into one row per file.
    id_cols = [
        when(PATH_LINES.is_good(), col(name)).alias(name) for name in PATH_LINES.fields
    ]
    paths = save(records.groupBy("file_name", *id_cols).agg(expr("count(*) AS copies")))
    current_edges = save(as_edges(edges).distinct().withColumn("found", lit(True)))

    joins = Joins.over(paths, "x", "y", "z")
    checked = paths.rows
    for src_col, dst_col in ("xy", "yz", "zx"):
        edge_lookup = current_edges.rows.toDF(src_col, dst_col, src_col + dst_col)
        checked = joins.lookup(
            checked,
            edge_lookup,
            src_col,
            dst_col,
            how="left",
            at_most=current_edges.n_rows,
        )
    return checked.groupBy("file_name").agg(
        expr("sum(if(x IS NOT NULL, copies, 0)) AS n_paths"),
        expr("sum(if(xy AND yz, copies, 0)) AS n_intact"),
        expr("sum(if(zx AND x <> z, copies, 0)) AS n_closed"),
    )
