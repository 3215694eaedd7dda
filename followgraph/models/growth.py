"""Forecast the path and triangle counts of the full graph from cheap capped runs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, ln

from followgraph.operators.edges import cap_edges, edge_count, simple_edges
from followgraph.operators.sizing import distinct_growth
from followgraph.operators.ties import Ties
from followgraph.scaling.levels import Levels
from followgraph.sources.tables import literal_table


def cap_growth_model(edges: DataFrame, caps: Iterable[int]) -> DataFrame:
    """Return ``(measure, n_points, slope, intercept, forecast)`` for ``paths`` and ``triangles``.

    Fit a least-squares regression of log count on log distinct edges, using the caps with a positive count,
    and extrapolate it to the size of the full graph. Triangles are enumerated only under the largest cap.
    With fewer than two distinct sizes, ``slope``, ``intercept`` and ``forecast`` are null.
    """
    levels = Levels(caps)
    ties = Ties(cap_edges(edges, max(levels.thresholds, default=0)))
    sizes = levels.totals(
        distinct_growth(ties, levels, "greatest(low, high)", "greatest(x, y, z)")
    )
    counts = sizes.selectExpr(
        "n_edges",
        "stack(2, 'paths', n_paths, 'triangles', n_triangles) AS (measure, n)",
    )
    points = counts.filter("n > 0").selectExpr(
        "measure", "ln(n_edges) AS x", "ln(n) AS y"
    )

    measures = literal_table(
        edges.sparkSession, [("paths",), ("triangles",)], "measure string"
    )
    regressions = (
        points.unionByName(measures, allowMissingColumns=True)
        .groupBy("measure")
        .agg(
            expr("int(count(y)) AS n_points"),
            expr("if(min(x) < max(x), regr_slope(y, x), NULL) AS slope"),
            expr("if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept"),
        )
    )
    log_total_edges = ln(edge_count(simple_edges(edges)).scalar())
    return regressions.withColumn(
        "forecast", exp(col("intercept") + col("slope") * log_total_edges)
    )
