"""Targeted edge-case tests on small graphs, and property-based tests of graph invariants."""

from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import followgraph as fg
from followgraph.operators.cores import cycle_truss
from followgraph.operators.motifs import four_cycle_count
from followgraph.operators.paths import count_closed, longer_path_counts
from tests.brute_force import Graph
from tests.support import create_edges_df, final_plan, collect_sorted_rows

# Each case holds the edges, the cap and the expected counts of (edges, paths, open paths, closed paths, triangles).
GRAPHS = {
    "empty": ("", None, (0, 0, 0, 0, 0)),
    "cycle": ("1,2 2,3 3,1", None, (3, 3, 3, 3, 1)),
    "transitive": ("1,2 2,3 1,3", None, (3, 1, 1, 0, 0)),
    "mutual": ("1,2 2,1", None, (2, 2, 0, 0, 0)),
    "both_ways": ("1,2 2,3 3,1 2,1 3,2 1,3", None, (6, 12, 6, 6, 2)),
    "loop": ("1,1", None, (1, 1, 0, 0, 0)),
    "loop_mutual": ("1,1 1,2 2,1", None, (3, 5, 2, 2, 0)),
    "duplicate": ("1,2 1,2 2,3 3,1", None, (4, 5, 5, 5, 1)),
    "shared_edge": ("1,2 2,3 3,1 2,4 4,1", None, (5, 6, 6, 6, 2)),
    "square": ("1,2 2,3 3,4 4,1", None, (4, 4, 4, 0, 0)),
    "at_cap": ("1,2 2,3 3,1", 3, (1, 0, 0, 0, 0)),
    "under_cap": ("1,2 2,3 3,1", 4, (3, 3, 3, 3, 1)),
    "negative": ("-1,0 0,1 1,-1", 2, (3, 3, 3, 3, 1)),
}


def value(df):
    return df.first()[0]


@pytest.mark.parametrize("name", GRAPHS)
def test_edge_path_and_triangle_counts(spark, name):
    edge_text, cap, expected = GRAPHS[name]
    edges = create_edges_df(spark, edge_text)
    n_open = fg.open_paths(fg.two_hop_paths(fg.cap_edges(edges, cap))).count()
    n_edges, n_paths, n_closed, n_triangles = (
        value(count_fn(edges, cap))
        for count_fn in (
            fg.edge_count,
            fg.two_hop_count,
            fg.closed_path_count,
            fg.triangle_count,
        )
    )
    assert (n_edges, n_paths, n_open, n_closed, n_triangles) == expected


@pytest.mark.parametrize("strategy", ["auto", "shuffle", "broadcast"])
@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(
        st.tuples(st.integers(-2, 3), st.integers(-2, 3)), min_size=15, max_size=40
    )
)
def test_closed_path_implementations_match_brute_force(spark, strategy, rows):
    edges = create_edges_df(spark, rows)
    expected = sorted(
        (x, y, z)
        for x, y in rows
        for middle, z in rows
        if y == middle and x != z and (z, x) in rows
    )
    paths = fg.open_paths(fg.two_hop_paths(edges, strategy))
    assert collect_sorted_rows(fg.closed_paths(paths, edges, strategy)) == expected
    assert collect_sorted_rows(fg.all_closed_paths(edges, strategy)) == expected
    assert value(count_closed(paths, edges)) == len(expected)
    assert (
        collect_sorted_rows(fg.triangles(edges, strategy=strategy))
        == Graph(rows).triangles
    )


def test_unknown_strategy_raises(spark):
    with pytest.raises(ValueError, match="strategy"):
        fg.triangle_count(create_edges_df(spark, "1,2"), strategy="fastest")


def test_as_edges_casts_custom_columns_and_drops_nulls(spark):
    df = spark.sql("VALUES ('1', 2), (NULL, 3) AS follows(fan, idol)")
    assert collect_sorted_rows(fg.as_edges(df, "fan", "idol")) == [(1, 2)]


def test_four_vertex_clique_has_six_four_cycles(spark):
    assert (
        value(four_cycle_count(create_edges_df(spark, list(permutations(range(4), 2)))))
        == 6
    )


def test_truss_with_higher_threshold(spark):
    edges = create_edges_df(
        spark, [*permutations(range(5), 2), *permutations(range(3, 7), 2)]
    )
    assert collect_sorted_rows(cycle_truss(edges, min_triangles=3)) == [
        (*edge, 3) for edge in permutations(range(5), 2)
    ]


def test_long_path_counts_exceed_64_bits(spark):
    self_loops = spark.range(100_001).selectExpr("1L AS src", "1L AS dst")
    assert collect_sorted_rows(longer_path_counts(self_loops)) == [
        (hops, 100_001**hops) for hops in range(1, 6)
    ]


def test_adjacency_lists_paginate_hubs_and_duplicate_edges(either_way):
    followers = sorted([*range(1, 40), *[20] * 25])
    edges = create_edges_df(
        either_way, [(follower, 0) for follower in followers] + [(0, 7)]
    ).repartition(5)
    assert collect_sorted_rows(
        fg.adjacency_lists(edges, page_size=10).filter("vertex = 0")
    ) == [
        (0, page, followers[10 * page : 10 * page + 10], [7] if page == 0 else [])
        for page in range(7)
    ]


def test_path_count_needs_one_shuffle_by_key_and_no_join(spark, odd_dir):
    plan = final_plan(
        fg.two_hop_count(spark.read.parquet(f"{odd_dir}/follow_edges.parquet"))
    )
    assert "Join" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_cap_filter_is_pushed_down_to_scan(spark, odd_dir):
    assert "LessThan(src,40)" in final_plan(
        fg.cap_edges(spark.read.parquet(f"{odd_dir}/follow_edges.parquet"), 40)
    )


@pytest.mark.parametrize(
    ("strategy", "limit", "expected"),
    [
        ("broadcast", 10**6, "BroadcastHash"),
        ("broadcast", 100, "ShuffledHash"),
        ("shuffle", 10**6, "ShuffledHash"),
    ],
)
def test_edges_are_broadcast_only_when_requested_and_under_limit(
    spark, odd_dir, strategy, limit, expected
):
    session = spark.newSession()
    session.conf.set("spark.followgraph.broadcastBytes", limit)
    edges = session.read.parquet(f"{odd_dir}/follow_edges.parquet")
    plan_tokens = final_plan(fg.triangle_count(edges, strategy=strategy)).split()
    assert Counter(token for token in plan_tokens if token.endswith("Join")) == {
        f"{expected}Join": 2
    }
