"""Accuracy tests for estimators and models on inputs large enough to exercise sampling, sketching and training."""

import random
from itertools import permutations
from math import comb

import numpy as np
import pytest
from followgraph.models.rings import score_ring_accounts
from followgraph.models.roles import MEASURES, assign_roles
from followgraph.operators import sampling
from followgraph.sources.tables import follow_edges, literal_table, read_table
from tests import brute_force, promises
from tests.support import create_edges_df, collect_sorted_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def data(folder):
    return promises.Dataset(folder)


@pytest.fixture(scope="module")
def circles():
    """Build 20 communities of 15 accounts, with sparse inter-community edges and a hub that every account follows."""
    rng = random.Random(5)
    pairs = permutations(range(300), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if rng.random() < (0.45 if a // 15 == b // 15 else 0.003)
    ]
    return edges + [(account, 999) for account in range(300)]


def test_triangle_estimate_is_accurate_and_deterministic_per_seed(spark):
    clique_df = spark.range(120 * 120).selectExpr(
        "id DIV 120 AS src", "id % 120 AS dst"
    )
    baseline, repartitioned, reseeded = (
        sampling.approx_triangle_count(edges_df, seed=seed).first().est_triangles
        for edges_df, seed in (
            (clique_df, 1),
            (clique_df.repartition(3), 1),
            (clique_df, 2),
        )
    )
    assert baseline == repartitioned != reseeded
    assert [baseline, reseeded] == pytest.approx([2 * comb(120, 3)] * 2, rel=0.05)


def test_samples_do_not_depend_on_row_order(spark, circles):
    forward_df = create_edges_df(spark, circles)
    reversed_df = create_edges_df(spark, circles[::-1] * 2).repartition(3)
    assert set(collect_sorted_rows(sampling.sample_edges(forward_df))) == set(
        collect_sorted_rows(sampling.sample_edges(reversed_df))
    )
    assert collect_sorted_rows(
        sampling.sample_two_hop_paths(forward_df, 50)
    ) == collect_sorted_rows(sampling.sample_two_hop_paths(reversed_df, 50))


def test_paths_are_sampled_uniformly(spark):
    edges = [(1, 0), (2, 0), (0, 2), (3, 0), (0, 3), (0, 4), (4, 1)]
    sample_counts = collect_sorted_rows(
        sampling.sample_two_hop_paths(create_edges_df(spark, edges))
        .groupBy("x", "y", "z")
        .count()
    )
    paths = sorted(brute_force.Graph(edges).paths())
    assert sample_counts == [
        (*path, pytest.approx(10_000 / len(paths), rel=0.12)) for path in paths
    ]


def test_ring_scores_meet_baseline_and_ignore_held_out_labels(spark, folder, data):
    edges_df = follow_edges(spark, folder)
    labels_df = read_table(spark, folder, "account_labels")
    model = score_ring_accounts(edges_df, labels_df)
    rows = collect_sorted_rows(model.scores)
    promises.ring_account_classifier(rows, data)

    ground_truth = dict(data.table("account_labels"))
    scores, true_labels = zip(
        *((score, ground_truth[vertex]) for vertex, held_out, score in rows if held_out)
    )
    assert model.area == pytest.approx(
        brute_force.roc_auc(scores, true_labels), abs=1e-3
    )

    flipped_labels_df = labels_df.selectExpr(
        "account_id", "if(account_id % 5 = 0, 1 - in_ring, in_ring) AS in_ring"
    )
    rescored_rows = collect_sorted_rows(
        score_ring_accounts(edges_df, flipped_labels_df).scores
    )
    assert [row[2] for row in rescored_rows] == pytest.approx([row[2] for row in rows])


def test_role_clustering_handles_distant_sparse_cluster(spark):
    rng = np.random.default_rng(0)
    features = np.vstack(
        [
            rng.integers(0, 8, (15_000, 4)),
            np.exp(rng.normal(14, 3, (4000, 4))).astype(int),
        ]
    )
    accounts_df = literal_table(
        spark, features.tolist(), ", ".join(f"{name} bigint" for name in MEASURES)
    )
    rows = np.array(collect_sorted_rows(assign_roles(accounts_df)))
    sq_distances, assignments = brute_force.squared_distances_to_centroids(
        np.log1p(rows[:, :4]), rows[:, 4]
    )
    assert (sq_distances.argmin(axis=1) == assignments).mean() >= 0.95
    assert sq_distances[
        np.arange(len(rows)), assignments
    ].sum() <= 1.1 * brute_force.best_kmeans_cost(np.log1p(features), 5)
