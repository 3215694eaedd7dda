"""Size, data quality and skew statistics for an edge table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number

from followgraph.operators.edges import degree_increments, degrees
from followgraph.operators.paths import two_hop_count, two_hop_counts_by_vertex


def graph_profile(raw_edges: DataFrame) -> DataFrame:
    """Summarize size, id range, null rows, duplicates, self-loops and maximum degrees in one row, using one scan."""
    # Normalize rows with any null to the edge (null, null), which the final aggregation counts separately.
    normalized = raw_edges.selectExpr(
        "nvl2(dst, bigint(src), NULL) AS src", "nvl2(src, bigint(dst), NULL) AS dst"
    )
    edge_counts = normalized.groupBy("src", "dst").agg(expr("count(*) AS copies"))
    vertex_stats = (
        degree_increments(edge_counts, "copies", "src = dst AS is_loop")
        .groupBy("vertex")
        .agg(
            expr("sum(n_in * copies) AS in_degree"),
            expr("sum(n_out * copies) AS out_degree"),
            expr("sum(n_out) AS n_followees"),
            expr("sum(n_out * copies) FILTER (WHERE is_loop) AS n_loops"),
        )
    )
    return vertex_stats.selectExpr(
        "coalesce(sum(out_degree) FILTER (WHERE vertex IS NULL), 0) AS n_null_rows",
        "coalesce(sum(out_degree) FILTER (WHERE vertex IS NOT NULL), 0) AS n_edges",
        "coalesce(sum(n_followees) FILTER (WHERE vertex IS NOT NULL), 0) AS n_distinct_edges",
        "coalesce(sum(n_loops), 0) AS n_self_loops",
        "count(vertex) AS n_vertices",
        "min(vertex) AS min_id",
        "max(vertex) AS max_id",
        "coalesce(max(in_degree) FILTER (WHERE vertex IS NOT NULL), 0) AS max_in_degree",
        "coalesce(max(out_degree) FILTER (WHERE vertex IS NOT NULL), 0) AS max_out_degree",
    )


def degree_distribution(edges: DataFrame) -> DataFrame:
    """Return ``(direction, degree, n_vertices, n_at_least)``: vertex counts with exactly and at least each degree."""
    unpivoted = degrees(edges).selectExpr(
        "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
    )
    histogram = unpivoted.groupBy("direction", "degree").agg(
        expr("count(*) AS n_vertices")
    )
    # Distinct degrees sum to at most the edge count m, so each window partition has at most about sqrt(2m) rows.
    cumulative_window = Window.partitionBy("direction").orderBy(desc("degree"))
    return histogram.withColumn(
        "n_at_least", F.sum("n_vertices").over(cumulative_window)
    )


def top_path_hubs(edges: DataFrame, k: int = 100) -> DataFrame:
    """Return ``(place, vertex, n_paths, cumulative_share)`` for the top ``k`` accounts by paths through them."""
    sort_cols = [desc("n_paths"), "vertex"]
    top_hubs = (
        two_hop_counts_by_vertex(edges)
        .filter("n_paths > 0")
        .orderBy(*sort_cols)
        .limit(k)
    )
    rank_window = Window.orderBy(*sort_cols)
    return top_hubs.select(
        row_number().over(rank_window).alias("place"),
        "vertex",
        "n_paths",
        (F.sum("n_paths").over(rank_window) / two_hop_count(edges).scalar()).alias(
            "cumulative_share"
        ),
    )
