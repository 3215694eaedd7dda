"""Basic edge table transformations that need at most one aggregation.

An edge ``(src, dst)`` means that ``src`` follows ``dst``. The table is a multiset: duplicates and self-loops
count unless an operator says otherwise. Every operator ignores rows with a null.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr


def as_edges(df: DataFrame, src_col: str = "src", dst_col: str = "dst") -> DataFrame:
    """Select two id columns as bigint ``(src, dst)`` edges, dropping rows where either is null."""
    return df.select(
        col(src_col).cast("bigint").alias("src"),
        col(dst_col).cast("bigint").alias("dst"),
    ).filter("src IS NOT NULL AND dst IS NOT NULL")


def cap_edges(edges: DataFrame, cap: int | None) -> DataFrame:
    """Keep edges with both ids strictly below ``cap``, including negative ids. Keep all if ``cap`` is None."""
    all_edges = as_edges(edges)
    return (
        all_edges
        if cap is None
        else all_edges.filter((col("src") < cap) & (col("dst") < cap))
    )


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Remove edges from a vertex to itself."""
    return as_edges(edges).filter("src <> dst")


def simple_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate the edges."""
    return drop_self_loops(edges).distinct()


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return two ``(vertex, neighbor, direction)`` rows per edge: ``out`` for its source and ``in`` for its target."""
    return as_edges(edges).selectExpr(
        "stack(2, src, dst, 'out', dst, src, 'in') AS (vertex, neighbor, direction)"
    )


def edge_multiplicity(edges: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct edge, returning ``(src, dst, multiplicity)``."""
    return as_edges(edges).groupBy("src", "dst").agg(expr("count(*) AS multiplicity"))


def edge_count(edges: DataFrame, cap: int | None = None) -> DataFrame:
    """Return a single row with the edge count, ``n_edges``."""
    return cap_edges(edges, cap).selectExpr("count(*) AS n_edges")


def degree_increments(edges: DataFrame, *extra_exprs: str) -> DataFrame:
    """Return two ``(vertex, n_in, n_out)`` rows per edge that sum to the degrees, plus any ``extra_exprs`` columns."""
    return edges.selectExpr(
        *extra_exprs, "stack(2, src, 0, 1, dst, 1, 0) AS (vertex, n_in, n_out)"
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, in_degree, out_degree)`` for each vertex. A self-loop adds one to both degrees."""
    increments = degree_increments(as_edges(edges))
    return increments.groupBy("vertex").agg(
        expr("sum(n_in) AS in_degree"), expr("sum(n_out) AS out_degree")
    )


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``vertex``."""
    return as_edges(edges).selectExpr("explode(array(src, dst)) AS vertex").distinct()


def linked_pairs(edges: DataFrame) -> DataFrame:
    """Return edge counts by pair and direction as ``(low_id, high_id, n_rising, n_falling)``, excluding self-loops."""
    pair_key = expr("least(src, dst) AS low_id"), expr("greatest(src, dst) AS high_id")
    counts = expr("count_if(src < dst) AS n_rising"), expr(
        "count_if(src > dst) AS n_falling"
    )
    return drop_self_loops(edges).groupBy(*pair_key).agg(*counts)


def two_way_arcs(edges: DataFrame) -> DataFrame:
    """Return each linked pair in both directions. ``along`` means src follows dst; ``against`` means the reverse."""
    return linked_pairs(edges).selectExpr(
        """stack(2, low_id, high_id, n_rising > 0, n_falling > 0,
                    high_id, low_id, n_falling > 0, n_rising > 0) AS (src, dst, along, against)"""
    )


def mutual_follows(edges: DataFrame) -> DataFrame:
    """Return ``(low_id, high_id, n_round_trips)`` for mutual follows. Duplicate edges multiply the count."""
    mutual = linked_pairs(edges).filter("n_rising > 0 AND n_falling > 0")
    return mutual.selectExpr(
        "low_id", "high_id", "2 * n_rising * n_falling AS n_round_trips"
    )
