"""Triadic closure rates and clustering coefficients. Duplicate edges and self-loops are ignored."""

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from followgraph.operators.ties import Ties


def _all_present(*edge_cols: str) -> str:
    return f"int(least({', '.join(edge_cols)}) > 0)"


def compute_closure_rate(edges: DataFrame) -> DataFrame:
    """Return one row with the fractions of paths x -> y -> z that are closed by z -> x and by x -> z.

    ``expected_triangles`` is the mean triangle count for a random graph with the same degrees.
    """
    ties = Ties(edges)
    cycles = f"{_all_present('xy', 'yz', 'zx')} + {_all_present('xz', 'zy', 'yx')}"
    shortcuts = " + ".join(
        _all_present(a + b, b + c, a + c) for a, b, c in permutations("xyz")
    )
    closure_counts = ties.triads().selectExpr(
        f"{cycles} AS n_cycles", f"{shortcuts} AS n_shortcuts"
    )
    accounts = ties.accounts().select("n_paths", "n_followers", "n_followees")
    return accounts.unionByName(closure_counts, allowMissingColumns=True).selectExpr(
        "coalesce(sum(n_paths), 0) AS n_paths",
        "coalesce(sum(n_cycles), 0) AS n_triangles",
        "try_divide(3 * coalesce(sum(n_cycles), 0), sum(n_paths)) AS cyclic_rate",
        "try_divide(coalesce(sum(n_shortcuts), 0), sum(n_paths)) AS shortcut_rate",
        "pow(try_divide(sum(n_followers * n_followees), sum(n_followees)), 3) / 3 AS expected_triangles",
    )


def closure_by_follower_band(edges: DataFrame) -> DataFrame:
    """Count paths and closed paths per ``band``, an account's follower count rounded down to a power of two."""
    ties = Ties(edges)
    band = expr(
        "if(n_followers = 0, 0L, shiftleft(1L, length(bin(n_followers)) - 1)) AS band"
    )
    return (
        ties.accounts(ties.cycles())
        .groupBy(band)
        .agg(
            expr("count(*) AS n_vertices"),
            expr("count_if(n_triangles > 0) AS n_in_triangle"),
            expr("sum(n_paths) AS n_paths"),
            expr("sum(n_triangles) AS n_closed"),
            expr("try_divide(sum(n_triangles), sum(n_paths)) AS closure_rate"),
        )
    )


def undirected_clustering(edges: DataFrame) -> DataFrame:
    """Return undirected local clustering coefficients as ``(vertex, n_neighbors, n_triangles, coefficient)``."""
    ties = Ties(edges)
    accounts = ties.accounts(ties.triads()).selectExpr(
        "vertex", "n_followers + n_followees - n_mutual AS n_neighbors", "n_triangles"
    )
    return accounts.selectExpr(
        "*",
        "try_divide(n_triangles, n_neighbors / 2 * (n_neighbors - 1)) AS coefficient",
    )
