"""Cost and coverage of a run under an id cap or a degree limit."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from followgraph.operators.edges import (
    as_edges,
    cap_edges,
    degree_increments,
    degrees,
    simple_edges,
)
from followgraph.operators.ties import Ties
from followgraph.operators.triangles import closed_path_count
from followgraph.scaling.joins import Joins
from followgraph.scaling.levels import Levels
from followgraph.scaling.running import running_totals, running_totals_per
from followgraph.sources.scratch import save

BUDGET_PERCENTS = (1, 5, 10, 25, 50)
DEGREE_LIMITS = (10, 30, 100, 1000, 10000)

# Vertices, edges and paths added when n_in and n_out new edges raise an account's degrees to all_in and all_out.
GROWTH_EXPRS = (
    "int(all_in = n_in AND all_out = n_out) AS n_vertices",
    "n_out AS n_edges",
    "all_in * all_out - (all_in - n_in) * (all_out - n_out) AS n_paths",
)


def _sum_degree_increments(increments: DataFrame, *keys: str) -> DataFrame:
    return increments.groupBy(*keys).agg(
        expr("sum(n_in) AS n_in"), expr("sum(n_out) AS n_out")
    )


def _growth_by_level(increments: DataFrame) -> DataFrame:
    """Compute the vertices, edges and paths added at each level. A window partition has at most one row per level."""
    running_window = (
        Window.partitionBy("vertex")
        .orderBy("level")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative = _sum_degree_increments(increments, "vertex", "level").withColumns(
        {
            "all_in": F.sum("n_in").over(running_window),
            "all_out": F.sum("n_out").over(running_window),
        }
    )
    return cumulative.selectExpr("level", *GROWTH_EXPRS)


def count_report(edges: DataFrame, cap: int | None = None) -> DataFrame:
    """Return ``(name, value)`` rows for the totals ``edges``, ``paths`` and ``closed_paths``."""
    edges = cap_edges(edges, cap)
    totals = degrees(edges).selectExpr(
        "sum(out_degree) AS edges", "sum(in_degree * out_degree) AS paths"
    )
    closed_count = closed_path_count(edges).selectExpr(
        "'closed_paths'", "n_closed_paths"
    )
    return totals.fillna(0).unpivot([], None, "name", "value").union(closed_count)


def cap_sweep(edges: DataFrame, caps: Iterable[int]) -> DataFrame:
    """Compute ``(cap, n_vertices, n_edges, n_paths)`` for each distinct cap in a single scan."""
    levels = Levels(caps)
    bucketed = as_edges(edges).select("src", "dst", levels.of("greatest(src, dst)"))
    return levels.totals(_growth_by_level(degree_increments(bucketed, "level")))


def largest_cap_within_budget(
    edges: DataFrame, percents: Iterable[int] = BUDGET_PERCENTS
) -> DataFrame:
    """Return the exact largest ``cap`` whose path count is within each percentage of all paths.

    An edge is included once the cap exceeds its larger id. Running totals over those ids give the graph size
    at every possible cap, so no search is needed. The result is empty if the graph has no paths.
    """
    edges = as_edges(edges)
    increments = _sum_degree_increments(
        degree_increments(edges, "greatest(src, dst) AS cap"), "vertex", "cap"
    )
    cumulative = running_totals_per(
        increments, "vertex", Joins(edges).hubs, ["cap"], all_in="n_in", all_out="n_out"
    )
    by_cap = cumulative.selectExpr("cap", *GROWTH_EXPRS).groupBy("cap")
    growth = save(
        by_cap.agg(
            expr("sum(n_edges) AS next_edges"), expr("sum(n_paths) AS next_paths")
        ),
        n_paths=expr("coalesce(sum(next_paths), 0)"),
    )
    sizes = running_totals(
        growth.rows, ["cap"], all_edges="next_edges", all_paths="next_paths"
    )
    budgets = [
        f"{percent}, {growth.measures['n_paths'] * percent // 100}L"
        for percent in sorted(set(percents))
    ]
    return (
        sizes.selectExpr(
            f"stack({len(budgets)}, {', '.join(budgets)}) AS (budget_percent, max_paths)",
            "cap",
            "all_edges - next_edges AS n_edges",
            "all_paths - next_paths AS n_paths",
            "all_paths",
        )
        .filter("n_paths <= max_paths AND max_paths < all_paths")
        .drop("all_paths")
    )


def triangle_cap_curve(edges: DataFrame, caps: Iterable[int]) -> DataFrame:
    """Return ``(cap, n_triangles, share)``, the number and fraction of triangles that each cap retains."""
    levels = Levels(caps)
    counts = (
        Ties(edges)
        .cycles()
        .groupBy(levels.of("greatest(x, y, z)"))
        .agg(expr("count(*) AS n_triangles"))
    )
    by_level = save(counts, total=expr("coalesce(sum(n_triangles), 0)"))
    share = try_divide("n_triangles", lit(by_level.measures["total"]))
    return levels.totals(by_level.rows).withColumn("share", share)


def triangle_search_cost(edges: DataFrame) -> DataFrame:
    """Return one row of cost metrics for an exact triangle count without running it.

    ``n_edges`` and ``n_paths`` count the distinct edges and paths between different accounts. Of those paths,
    the search only checks the ``n_wedges`` whose middle vertex ranks lowest. ``max_wedges`` is the maximum
    wedge count per vertex.
    """
    ties = Ties(edges)
    wedge_count = expr(
        "count_if(down > 0) * count_if(up > 0) - count_if(down > 0 AND up > 0) AS n_wedges"
    )
    wedges_by_vertex = ties.rows.groupBy(col("low").alias("vertex")).agg(wedge_count)
    return wedges_by_vertex.unionByName(
        ties.accounts(), allowMissingColumns=True
    ).selectExpr(
        "coalesce(sum(n_followees), 0) AS n_edges",
        "coalesce(sum(n_paths), 0) AS n_paths",
        "coalesce(sum(n_wedges), 0) AS n_wedges",
        "coalesce(max(n_wedges), 0) AS max_wedges",
    )


def distinct_growth(
    ties: Ties, levels: Levels, tie_expr: str, triangle_expr: str
) -> DataFrame:
    """Compute the distinct edges, paths of three distinct accounts and triangles added at each level.

    ``tie_expr`` and ``triangle_expr`` are SQL expressions compared against each threshold to decide whether
    a tie or triangle is retained.
    """
    edge_flags = {"up": expr("int(up > 0)"), "down": expr("int(down > 0)")}
    bucketed = ties.rows.withColumns(edge_flags | {"level": levels.of(tie_expr)})
    increments = bucketed.selectExpr(
        "level", "stack(2, low, down, up, high, up, down) AS (vertex, n_in, n_out)"
    )
    paths = _growth_by_level(increments).selectExpr(
        "level", "n_edges", "n_paths", "0L AS n_triangles"
    )
    round_trip_corrections = bucketed.filter("up = down").selectExpr(
        "level", "0L", "-2L", "0L"
    )
    triangles = (
        ties.cycles()
        .select(levels.of(triangle_expr))
        .selectExpr("level", "0L", "0L", "1L")
    )
    return paths.union(round_trip_corrections).union(triangles)


def hub_removal_sweep(
    edges: DataFrame, limits: Iterable[int] = DEGREE_LIMITS
) -> DataFrame:
    """Return the size of the deduplicated graph after removing the accounts above each ``max_degree``.

    Triangles are enumerated once, regardless of the number of limits.
    """
    levels = Levels(limits, "max_degree", inclusive=True)
    ties = Ties(save(simple_edges(edges)).rows, light_degree=0)
    remaining = distinct_growth(ties, levels, "high_rank", "greatest(x_rank, z_rank)")
    # Count each account as removed from level 0 until the first level that retains it.
    first_retained = ties.accounts().select(
        levels.of("n_followers + n_followees").alias("kept_from")
    )
    removed = first_retained.selectExpr(
        "stack(2, 0, 1, kept_from, -1) AS (level, n_removed)"
    )
    return levels.totals(removed.unionByName(remaining, allowMissingColumns=True))
