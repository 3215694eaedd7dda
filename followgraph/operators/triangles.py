"""Directed follow triangles x -> y -> z -> x and their closed paths.

A triangle has three distinct accounts. Its rotations count as the same triangle and its reverse as a different
one; duplicate edges and self-loops are ignored. A closed path is a two-hop path with ``x <> z`` for which an edge
z -> x exists. Closed paths may include self-loops, and duplicates of a path's own edges multiply its count.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from followgraph.functions.cycles import explode_triangle_edges, canonical_rotation
from followgraph.operators.edges import as_edges, cap_edges
from followgraph.operators.ties import Ties
from followgraph.scaling.copies import expand_copies, repartition_copies
from followgraph.scaling.joins import Strategy
from followgraph.scaling.sieves import BloomFilter


def triangles(
    edges: DataFrame,
    cap: int | None = None,
    strategy: Strategy = "auto",
    *,
    sieve: BloomFilter | None = None
) -> DataFrame:
    """Return ``(x, y, z)`` for each triangle, rotated so that ``x`` is its smallest id.

    Pass a Bloom filter containing all ``edges`` as ``sieve`` to reduce shuffle volume.
    """
    return (
        Ties(cap_edges(edges, cap), strategy)
        .cycles(sieve)
        .select("x", "y", "z")
        .withColumns(canonical_rotation())
    )


def triangle_count(
    edges: DataFrame,
    cap: int | None = None,
    strategy: Strategy = "auto",
    *,
    sieve: BloomFilter | None = None
) -> DataFrame:
    """Return one row with the triangle count, ``n_triangles``."""
    return triangles(edges, cap, strategy, sieve=sieve).selectExpr(
        "count(*) AS n_triangles"
    )


def triangles_by_vertex(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, n_paths, n_triangles, closure_rate)`` over the distinct paths through each account."""
    ties = Ties(edges)
    return ties.accounts(ties.cycles()).selectExpr(
        "vertex",
        "n_paths",
        "n_triangles",
        "try_divide(n_triangles, n_paths) AS closure_rate",
    )


def triangles_by_edge(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, n_triangles)`` for each distinct edge, excluding self-loops."""
    ties = Ties(edges)
    triangle_edges = (
        ties.cycles().select(explode_triangle_edges()).withColumn("is_side", lit(True))
    )
    all_edges = triangle_edges.union(ties.edges().withColumn("is_side", lit(False)))
    return all_edges.groupBy("src", "dst").agg(expr("count_if(is_side) AS n_triangles"))


def _closed_paths_with_self_loops(edges: DataFrame, ties: Ties) -> DataFrame:
    """Return ``(x, y, z, copies)`` for closed paths made of a self-loop and one edge of a mutual follow."""
    loops = (
        as_edges(edges)
        .filter("src = dst")
        .groupBy(col("src").alias("vertex"))
        .agg(expr("count(*) AS n"))
    )
    loops, n_loops = ties.joins.measured(loops, ties.n_edges)
    mutual = ties.ends().filter("n_out > 0 AND n_in > 0")
    return ties.joins.lookup(mutual, loops, "vertex", at_most=n_loops).selectExpr(
        "stack(2, vertex, vertex, neighbor, n * n_out, neighbor, vertex, vertex, n_in * n) AS (x, y, z, copies)"
    )


def all_closed_paths(edges: DataFrame, strategy: Strategy = "auto") -> DataFrame:
    """Return ``(x, y, z)`` for each closed path, covering both triangle rotations and paths with self-loops."""
    ties = Ties(edges, strategy)
    rotations = ties.cycles().selectExpr(
        "stack(3, x, y, z, xy * yz, y, z, x, yz * zx, z, x, y, zx * xy) AS (x, y, z, copies)"
    )
    return expand_copies(
        repartition_copies(rotations.union(_closed_paths_with_self_loops(edges, ties)))
    )


def closed_path_reconciliation(
    edges: DataFrame, strategy: Strategy = "auto"
) -> DataFrame:
    """Return one row splitting ``n_closed_paths`` into 3 x ``n_triangles``, ``from_self_loops``, ``from_repeats``."""
    ties = Ties(edges, strategy)
    duplicate_paths_expr = "xy * yz + yz * zx + zx * xy - 3 AS repeated"
    triangle_counts = ties.cycles().selectExpr(
        "1L AS found", "0L AS looped", duplicate_paths_expr
    )
    loop_counts = _closed_paths_with_self_loops(edges, ties).selectExpr(
        "0L", "copies", "0L"
    )
    return triangle_counts.union(loop_counts).selectExpr(
        "coalesce(sum(3 * found + looped + repeated), 0) AS n_closed_paths",
        "coalesce(sum(found), 0) AS n_triangles",
        "coalesce(sum(looped), 0) AS from_self_loops",
        "coalesce(sum(repeated), 0) AS from_repeats",
    )


def closed_path_count(
    edges: DataFrame, cap: int | None = None, strategy: Strategy = "auto"
) -> DataFrame:
    """Return one row with ``n_closed_paths``, computed without enumerating the paths."""
    return closed_path_reconciliation(cap_edges(edges, cap), strategy).select(
        "n_closed_paths"
    )
