"""Score accounts by how closely their graph features resemble those of known ring members."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from followgraph.models.logistic import Scored, fit_logistic, roc_areas, tally
from followgraph.operators.ties import Ties
from followgraph.sources.scratch import save

FEATURES = {
    "followers": "log1p(n_followers)",
    "followees": "log1p(n_followees)",
    "mutuals": "log1p(n_mutual)",
    "triangles": "log1p(n_triangles)",
    "closure": "n_triangles / (n_paths + 1)",
    "reciprocity": "n_mutual / (n_followers + n_followees - n_mutual + 1)",
    "members_nearby": "log1p(n_members)",
    "outsiders_nearby": "log1p(n_outsiders)",
}


def _count_neighbor_labels(ties: Ties, training_labels: DataFrame) -> DataFrame:
    """Return ``(vertex, n_members, n_outsiders)``. An account is never its own neighbor, so its label cannot leak."""
    labels = training_labels.withColumnRenamed("vertex", "neighbor")
    neighbors = ties.joins.lookup(
        ties.ends().select("vertex", "neighbor"),
        labels,
        "neighbor",
        at_most=labels.count(),
    )
    counts = expr("count_if(label) AS n_members"), expr(
        "count_if(NOT label) AS n_outsiders"
    )
    return neighbors.groupBy("vertex").agg(*counts)


def score_ring_accounts(
    edges: DataFrame, labels: DataFrame, hold_out_every: int = 5, step: float = 0.05
) -> Scored:
    """Train on ``in_ring`` from ``labels`` and return ``(vertex, held_out, score)`` for every known account.

    Labels of ids divisible by ``hold_out_every`` are held out and used only to evaluate the model against a
    triangle-count baseline. Scores fall back to that baseline if either class has no training labels.
    Features are rounded to the nearest ``step`` for training and left unrounded for scoring.
    """
    is_held_out = f"label IS NOT NULL AND vertex % {hold_out_every} = 0"
    is_training = f"label IS NOT NULL AND vertex % {hold_out_every} <> 0"
    vertex_labels = labels.selectExpr(
        "account_id AS vertex", "if(in_ring IN (0, 1), in_ring = 1, NULL) AS label"
    )
    ties = Ties(edges)
    accounts = save(
        ties.accounts(ties.cycles())
        .join(
            _count_neighbor_labels(ties, vertex_labels.filter(is_training)),
            "vertex",
            "left",
        )
        .join(vertex_labels, "vertex", "full")
        .fillna(0)
        .selectExpr(
            "vertex",
            "label",
            f"{is_held_out} AS held_out",
            "n_triangles / (n_triangles + 1) AS baseline",
            *(f"{formula} AS {name}" for name, formula in FEATURES.items()),
        )
    ).rows

    fitted = fit_logistic(
        tally(accounts.filter(is_training), list(FEATURES), step), list(FEATURES)
    )
    score = col("baseline") if fitted is None else fitted
    aucs = roc_areas(
        accounts.filter("held_out").withColumn("weight", lit(1.0)),
        score,
        col("baseline"),
    )
    return Scored(
        accounts.select("vertex", "held_out", score.alias("score")),
        fitted is not None,
        *aucs,
    )
