"""Cluster accounts into roles with k-means on their follower, followee, mutual follow and triangle counts.

Accounts with identical features form one weighted point. MLlib's initialization ignores weights and would waste
centers on a few hubs, so weighted k-means++ is implemented here. Several runs are fitted in parallel, with one
Spark job over all points per iteration, and the lowest-cost run is kept.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    expr,
    ifnull,
    lit,
    log1p,
    min_by,
    when,
)

from followgraph.functions.hashing import uniform
from followgraph.operators.ties import Ties
from followgraph.sources.scratch import save

MEASURES = ("n_followers", "n_followees", "n_mutual", "n_triangles")

_N_RUNS = 12
_CONVERGENCE_TOLERANCE = 0.005

Centers = list[list[float]]


def _squared_distances(runs: list[Centers], run_expr: str = "run") -> Column:
    """Return the squared distance from ``point`` to each center of a run."""
    # Passing the centers as one constant keeps them out of the generated code, so it is compiled only once.
    centers = (
        f"from_json('{json.dumps(runs)}', 'array<array<array<double>>>')[{run_expr}]"
    )
    squared_distance = " + ".join(
        f"pow(point[{axis}] - center[{axis}], 2)" for axis in range(len(MEASURES))
    )
    return expr(f"transform({centers}, center -> {squared_distance})")


def _nearest_center_index(distances_col: str) -> Column:
    return expr(f"int(array_position({distances_col}, array_min({distances_col})) - 1)")


def _with_distances_per_run(points: DataFrame, runs: list[Centers]) -> DataFrame:
    return points.selectExpr(
        "*", f"explode(sequence(0, {len(runs) - 1})) AS run"
    ).withColumn("squares", _squared_distances(runs))


def _init_centers(points: DataFrame, k: int, seed: int) -> list[Centers]:
    """Sample k-means++ centers in proportion to weight times squared distance, using exponential sort keys."""
    runs = [[] for _ in range(_N_RUNS)]
    sampling_weight = col("weight") * ifnull(array_min("squares"), lit(1))
    for step in range(k):
        sort_key = -log1p(-uniform(seed, lit(step), "run", "point")) / sampling_weight
        next_center = min_by("point", sort_key)
        for run, center in (
            _with_distances_per_run(points, runs)
            .filter(sampling_weight > 0)
            .groupBy("run")
            .agg(next_center)
            .collect()
        ):
            runs[run].append(center)
    return runs


def _fit_best_centers(points: DataFrame, runs: list[Centers]) -> Centers:
    """Run Lloyd's algorithm until almost no accounts change cluster, and return the lowest-cost run's centers."""
    previous_runs, converged = [[] for _ in runs], []
    means = array(
        *(
            expr(f"sum(weight * point[{axis}]) / sum(weight)")
            for axis in range(len(MEASURES))
        )
    )
    excess_reassignments = col("weight") * when(
        _nearest_center_index("squares") == _nearest_center_index("before"),
        -_CONVERGENCE_TOLERANCE,
    ).otherwise(1)
    aggregations = (
        means.alias("mean"),
        expr("sum(weight * array_min(squares)) AS cost"),
        F.sum(excess_reassignments).alias("unrest"),
    )
    while runs:
        distances = _with_distances_per_run(points, runs).withColumn(
            "before", _squared_distances(previous_runs)
        )
        clusters = sorted(
            distances.groupBy("run", _nearest_center_index("squares"))
            .agg(*aggregations)
            .collect()
        )
        current_runs, previous_runs, runs = runs, [], []
        for run, centers in enumerate(current_runs):
            run_clusters = [cluster for cluster in clusters if cluster.run == run]
            if sum(cluster.unrest for cluster in run_clusters) > 0:
                previous_runs.append(centers)
                runs.append([cluster.mean for cluster in run_clusters])
            else:
                converged.append(
                    (
                        sum(cluster.cost for cluster in run_clusters),
                        [cluster.mean for cluster in run_clusters],
                    )
                )
    return min(converged)[1]


def assign_roles(accounts: DataFrame, n_roles: int = 5, seed: int = 0) -> DataFrame:
    """Add a ``role`` to rows that have the ``MEASURES`` columns, numbered from least to most connected.

    Distances are computed on log1p-transformed features.
    """
    features = accounts.withColumn("point", array(*map(log1p, MEASURES)))
    points = save(features.groupBy("point").agg(expr("count(*) AS weight")))
    if not points.n_rows:
        return accounts.withColumn("role", lit(0))
    centers = sorted(
        _fit_best_centers(points.rows, _init_centers(points.rows, n_roles, seed)),
        key=sum,
    )
    distances = features.withColumn("squares", _squared_distances([centers], "0"))
    return distances.select(
        *accounts.columns, _nearest_center_index("squares").alias("role")
    )


def account_roles(edges: DataFrame, n_roles: int = 5, seed: int = 0) -> DataFrame:
    """Return each ``vertex`` with its ``MEASURES`` columns and assigned role."""
    ties = Ties(edges)
    return assign_roles(
        save(ties.accounts(ties.cycles()).select("vertex", *MEASURES)).rows,
        n_roles,
        seed,
    )
