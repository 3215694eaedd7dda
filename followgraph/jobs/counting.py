"""The five counting jobs. Each reads edge files, prints its metrics and returns them as ``(name, value)`` rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from followgraph.functions.records import (
    EDGE_LINES,
    EDGE_TOKENS,
    PATH_LABEL,
    format_path_line,
)
from followgraph.jobs.output import JobOutput, read_records
from followgraph.operators.edges import degree_increments
from followgraph.operators.paths import (
    count_closed,
    open_paths,
    two_hop_count,
    two_hop_paths,
)
from followgraph.operators.triangles import triangle_count
from followgraph.scaling.joins import Strategy
from followgraph.sources.text import read_paths

# Default id caps (exclusive upper bounds on vertex ids) for the capped jobs.
CLOSED_PATH_CAP = 30_000
EDGE_COUNT_CAP = 62_500
PATH_LISTING_CAP = 100_000

# Input file name expected by the triangle jobs, and names of the output stages that store paths.
EDGE_FILE = "edges.csv"
INTERMEDIATE = "Intermediate"
PATHS = "Paths"


def _collect_scalar(df: DataFrame) -> int:
    return df.collect()[0][0]


def _aggregate_degrees_and_bad_records(records: DataFrame) -> DataFrame:
    """Aggregate degrees and bad records together, so one scan yields both the count and the rows to quarantine."""
    increments = degree_increments(records, "file_name", "record").withColumn(
        "vertex", expr("IF(record IS NULL, vertex, 0)")
    )
    grouped = increments.groupBy("vertex", "file_name", "record")
    degrees = grouped.agg(
        expr("sum(n_in) AS in_degree"), expr("sum(n_out) AS out_degree")
    )
    return degrees.selectExpr("*", "record IS NULL AS is_good", "in_degree AS copies")


def count_two_hop_paths(
    spark: SparkSession, input_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Count all two-hop paths exactly, to determine whether an exact triangle count is feasible."""
    output = JobOutput(spark, output_dir).refuse_if_finished()
    degrees = _aggregate_degrees_and_bad_records(
        read_records(spark, input_dir, EDGE_TOKENS)
    )
    n_paths = expr("ifnull(sum(IF(is_good, in_degree * out_degree, 0)), 0)")
    return output.finish(COUNT=output.tally(input_dir, degrees, n_paths, strict))


def count_capped_edges(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cap: int | None = EDGE_COUNT_CAP,
    strict: bool = False,
) -> DataFrame:
    """Count the edges with both vertex ids below ``cap``."""
    output = JobOutput(spark, output_dir).refuse_if_finished()
    records = read_records(spark, input_dir, EDGE_TOKENS, cap)
    return output.finish(
        COUNT=output.tally(input_dir, records, count_if("is_good"), strict)
    )


def list_capped_paths(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cap: int | None = PATH_LISTING_CAP,
    strict: bool = False,
) -> DataFrame:
    """Write the two-hop paths with all ids below ``cap`` as labelled lines, and count them."""
    output = JobOutput(spark, output_dir).refuse_if_finished()
    edges = output.load(input_dir, EDGE_TOKENS, strict, cap)
    output.stage(PATHS).publish(
        edges.key,
        lambda: two_hop_paths(edges.rows).select(format_path_line(PATH_LABEL)),
        "text",
    )
    # Derive the line count from vertex degrees to avoid rereading the output.
    return output.finish(COUNT=_collect_scalar(two_hop_count(edges.rows)))


def count_closed_paths(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cap: int | None = CLOSED_PATH_CAP,
    strict: bool = False,
) -> DataFrame:
    """Materialize open paths with ids below ``cap``, then count those with a closing edge and the distinct triangles.

    TRIANGLE_COUNT counts each triangle once per rotation, or more if there are duplicate edges. A rerun with
    the same records and cap reuses the materialized paths if they are complete.
    """
    output = JobOutput(spark, output_dir)
    edges = output.load(f"{input_dir}/{EDGE_FILE}", EDGE_LINES, strict, cap)
    paths_dir = output.stage(INTERMEDIATE).publish(
        edges.key,
        lambda: open_paths(two_hop_paths(edges.rows)).select(format_path_line(None)),
        "text",
    )
    n_closed = _collect_scalar(count_closed(read_paths(spark, paths_dir), edges.rows))
    return output.finish(
        TRIANGLE_COUNT=n_closed,
        DISTINCT_TRIANGLES=_collect_scalar(triangle_count(edges.rows)),
    )


def count_triangles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cap: int | None = None,
    strict: bool = False,
    strategy: Strategy = "auto",
) -> DataFrame:
    """Count distinct triangles in a single step, without materializing paths."""
    output = JobOutput(spark, output_dir).refuse_if_finished()
    edges = output.load(f"{input_dir}/{EDGE_FILE}", EDGE_LINES, strict, cap)
    return output.finish(
        DISTINCT_TRIANGLES=_collect_scalar(
            triangle_count(edges.rows, strategy=strategy)
        )
    )
