"""Test that queries on path endpoint pairs return exact counts without shuffling one row per path."""

from collections import Counter

import pytest

from followgraph import settings
from followgraph.operators.paths import all_closing_pairs
from followgraph.operators.reach import follow_suggestions
from tests.support import (
    create_edges_df,
    sum_plan_metric,
    generate_random_edges,
    collect_sorted_rows,
    short_of_room,
)

EDGES = generate_random_edges(300, 9000)


@pytest.fixture(scope="module")
def n_paths():
    followees = {
        account: [dst for src, dst in EDGES if src == account] for account in range(300)
    }
    return Counter((x, z) for x, y in EDGES for z in followees[y] if x != z)


@pytest.fixture
def edges(spark):
    session = short_of_room(spark)
    session.conf.set(settings.TASK_ROWS, "20000")
    return create_edges_df(session, EDGES)


def _count_shuffled_rows(df):
    return sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def test_follow_suggestions_are_exact_with_bounded_shuffle(edges, n_paths):
    suggestions = follow_suggestions(edges, k=2)
    candidates = {account: [] for account in range(300)}
    assert _count_shuffled_rows(suggestions) < 5 * len(EDGES)
    for x, z in n_paths.keys() - set(EDGES):
        candidates[x].append((-n_paths[x, z], z))
    top_k = {
        x: enumerate(sorted(scores)[:2], start=1) for x, scores in candidates.items()
    }
    assert collect_sorted_rows(suggestions) == [
        (x, rank, z, -n) for x in top_k for rank, (n, z) in top_k[x]
    ]


def test_closing_pairs_with_duplicate_edges(edges, n_paths):
    closing_pairs = all_closing_pairs(edges.union(edges))
    reversed_edges = {(x, z) for z, x in EDGES}
    assert _count_shuffled_rows(closing_pairs) < 5 * len(EDGES)
    assert collect_sorted_rows(closing_pairs) == sorted(
        (z, x, 4 * n_paths[x, z], (x, z) in reversed_edges)
        for x, z in n_paths.keys() | reversed_edges
    )
