"""Skew tests. A hub with 100,000 mutual follows has ten billion two-hop paths, so no query may enumerate them."""

import random
from collections import Counter

import pytest

import followgraph as fg
from followgraph.operators import motifs, reach, sampling
from followgraph.operators.busy import choose_cheapest_classes
from followgraph.scaling.joins import Joins
from followgraph.sources.scratch import save
from tests import brute_force, made_up
from tests.support import (
    easily_hot,
    create_edges_df,
    final_plan,
    collect_sorted_rows,
    scaled_out,
)

N = 100_000


@pytest.fixture
def star(spark):
    spokes_df = spark.range(1, N + 1).selectExpr(
        "stack(2, id, 0L, 0L, id) AS (src, dst)"
    )
    return spokes_df.union(create_edges_df(spark, "1,2"))


def test_counts(star):
    assert collect_sorted_rows(fg.count_report(star)) == [
        ("closed_paths", 3),
        ("edges", 2 * N + 1),
        ("paths", N * N + N + 2),
    ]


def test_motifs(star):
    assert collect_sorted_rows(motifs.triad_census(star).filter("n_triads > 0")) == [
        ("201", N * (N - 1) // 2 - 1),
        ("210", 1),
    ]
    assert collect_sorted_rows(motifs.four_cycle_count(star)) == [(0,)]


def test_audience(star):
    assert collect_sorted_rows(
        reach.two_hop_audience(star).groupBy("n_audience").count()
    ) == [(N, N + 1)]


def test_suggestions(star):
    suggestions = collect_sorted_rows(reach.follow_suggestions(star, k=2))
    assert len(suggestions) == 2 * N
    assert suggestions[:4] == [(1, 1, 3, 1), (1, 2, 4, 1), (2, 1, 1, 1), (2, 2, 3, 1)]


def test_missing_closing_edges(star):
    assert collect_sorted_rows(reach.top_missing_closers(star, k=3)) == [
        (1, 1, 3, 1),
        (2, 1, 4, 1),
        (3, 1, 5, 1),
    ]


def test_path_sample(star):
    sampled_paths = sampling.sample_two_hop_paths(star, n_draws=500).collect()
    assert {path.y for path in sampled_paths} == {0}
    assert len({path.x for path in sampled_paths}) > 490


def get_hub_accounts(spark, edges):
    graph = save(create_edges_df(spark, brute_force.Graph(edges).edges))
    classes = choose_cheapest_classes(graph, Joins.over(graph), fg.degrees(graph.rows))
    accounts_df = graph.rows.selectExpr("src AS y")
    return (
        [
            vertex
            for (vertex,) in collect_sorted_rows(
                accounts_df.subtract(classes.ordinary(accounts_df))
            )
        ]
        if classes
        else []
    )


def test_only_accounts_with_high_path_counts_are_hubs(spark):
    assert get_hub_accounts(easily_hot(spark), made_up.make_skewed_graph()) == [
        0,
        1,
        2,
        3,
    ]


def test_hubs_that_produce_singleton_classes_are_not_selected(spark):
    rng = random.Random(3)
    edges = [
        (hub, follower)
        for hub in range(16)
        for follower in rng.sample(range(16, 316), 150)
    ]
    assert (
        get_hub_accounts(easily_hot(spark), edges + [edge[::-1] for edge in edges])
        == []
    )


def test_detects_100_hubs_without_materializing_their_paths(spark, saved_sizes):
    followers_df = spark.range(100, 110_100).selectExpr("id", "id % 100 AS hub")
    edges_df = followers_df.selectExpr("stack(2, id, hub, hub, id) AS (src, dst)")
    suggestions_df = reach.follow_suggestions(edges_df, k=1).select("src", "dst")
    assert collect_sorted_rows(suggestions_df) == collect_sorted_rows(
        followers_df.selectExpr("id", "if(id < 200, id + 100, hub + 100)")
    )
    assert saved_sizes.count(100) == 1 and max(saved_sizes) == 220_000


def test_top_missing_closing_edges_with_multiple_hubs(spark):
    graph = brute_force.Graph(made_up.make_skewed_graph())
    path_counts = Counter(
        (z, x) for x, _, z in graph.paths() if (z, x) not in graph.edges
    )
    top_pairs = sorted(path_counts, key=lambda pair: (-path_counts[pair], pair))[:40]
    expected = [
        (rank, *pair, path_counts[pair]) for rank, pair in enumerate(top_pairs, start=1)
    ]
    assert (
        collect_sorted_rows(
            reach.top_missing_closers(
                create_edges_df(easily_hot(spark), graph.edges), k=40
            )
        )
        == expected
    )


def test_suggestions_apply_partial_top_k_before_shuffle(spark):
    plan = final_plan(
        reach.follow_suggestions(
            create_edges_df(scaled_out(spark), made_up.make_cycle_edges(range(9)))
        )
    )
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )
