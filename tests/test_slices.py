"""Test that a triangle count slice scans the ranked edges once per triangle side, unless the graph requires more."""

from itertools import permutations

import pytest

from followgraph import settings
from followgraph.operators.ties import Ties, ranked_ties
from followgraph.sources.scratch import save
from tests import brute_force
from tests.support import (
    create_edges_df,
    final_plan,
    generate_random_edges,
    collect_sorted_rows,
    scaled_out,
)

# Two hubs follow each other and share their neighbors, so both have a high rank and low fan-out.
HUB_EDGES = [
    (0, 1),
    (1, 0),
    *((i, 0) for i in range(2, 60)),
    *((1, i) for i in range(2, 60)),
]


def _get_second_slice_plan(session, edges):
    """Verify the triangle count for the second of four slices and return its query plan."""
    ties = Ties.from_table(save(ranked_ties(create_edges_df(session, edges))).rows)
    count_df = ties.close(ties.wedges_whose_least_id("pmod({}, 4) = 1")).selectExpr(
        "count(*)"
    )
    assert collect_sorted_rows(count_df) == [
        (sum(x % 4 == 1 for x, _, _ in brute_force.Graph(edges).triangles),)
    ]
    return final_plan(count_df)


def test_low_fan_out_hubs_need_no_extra_scans(spark):
    session = scaled_out(spark)
    session.conf.set(settings.GROUP_ROWS, "50")
    assert (
        _get_second_slice_plan(
            session, [(src + 1, dst + 1) for src, dst in HUB_EDGES]
        ).count("FileScan")
        == 3
    )


def test_high_fan_out_uses_tiled_join(spark):
    assert "_left" in _get_second_slice_plan(
        scaled_out(spark), generate_random_edges(40, 600)
    )


def test_dense_graph_generates_only_paths_in_slice(spark):
    assert "Union" in _get_second_slice_plan(spark, list(permutations(range(40), 2)))
