"""Test that the scaling primitives return correct results and distribute hot keys across partitions."""

from itertools import accumulate, pairwise, permutations

import pytest
from pyspark.sql.functions import broadcast, desc, lit, spark_partition_id

from followgraph.operators.cores import cycle_truss
from followgraph.operators.ties import Ties
from followgraph.scaling.copies import number_copies, split_copies, repartition_copies
from followgraph.scaling.joins import Joins, row_bytes
from followgraph.scaling.levels import MAX_THRESHOLDS, Levels, collect_caps
from followgraph.scaling.running import running_totals, running_totals_per
from followgraph.scaling.tiles import join_in_tiles
from followgraph.sources.scratch import save
from tests import brute_force
from tests.support import (
    create_edges_df,
    final_plan,
    merging,
    sum_plan_metric,
    collect_sorted_rows,
    scaled_out,
)


@pytest.fixture
def cluster(spark):
    session = scaled_out(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def get_largest_partition_fraction(df):
    partition_ids = df.select(spark_partition_id().alias("task"))
    partition_sizes = [
        size for _, size in partition_ids.groupBy("task").count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_distributes_duplicate_rows_across_partitions(cluster):
    skewed_df = cluster.range(60_000, numPartitions=64).selectExpr(
        "if(id % 2 = 0, -5, id) AS key"
    )
    lookup_df = cluster.range(-5, 60_000).selectExpr("id AS key", "2 * id AS doubled")
    joins = Joins(skewed_df)
    joined = joins.lookup(skewed_df, lookup_df, "key")
    assert joins.hubs == [-5]
    assert joined.filter("doubled = 2 * key").count() == 60_000
    assert get_largest_partition_fraction(joined) < 0.25


def test_tiled_join_distributes_hot_key_output(cluster):
    left = cluster.range(300).selectExpr("0 AS y", "id AS x")
    right = cluster.range(200).selectExpr("0 AS y", "id AS z")
    joined = join_in_tiles(
        left, right, ["y"], Joins(left), n_right=200, spread_by=["x"]
    )
    assert joined.count() == joined.distinct().count() == 60_000
    assert get_largest_partition_fraction(joined) < 0.2


def test_broadcast_path_join_distributes_skewed_start_vertex(spark):
    left = spark.range(9000).selectExpr("if(id < 4500, 0, id) AS x", "id AS y")
    right = spark.range(9000).selectExpr("id AS y", "id AS z")
    assert (
        get_largest_partition_fraction(
            join_in_tiles(left, right, ["y"], Joins(left), 9000, spread_by=["x"])
        )
        < 0.2
    )


def test_row_copies_are_repartitioned_and_numbered(cluster):
    numbered = number_copies(
        repartition_copies(cluster.sql("SELECT 'a' AS value, 5000L AS copies"))
    )
    assert collect_sorted_rows(numbered) == [("a", number) for number in range(1, 5001)]
    assert get_largest_partition_fraction(numbered) < 0.2


def test_split_copies_preserves_total_and_limits_chunk_count(spark):
    chunks = split_copies(spark.sql(f"SELECT {10**17 + 1}L AS copies"), 32)
    assert collect_sorted_rows(
        chunks.selectExpr("sum(copies)", "count(*) <= 65536")
    ) == [(10**17 + 1, True)]


def test_global_running_totals(cluster):
    totals = running_totals(cluster.range(1000), [desc("id")], total="id")
    assert [total for _, total in reversed(collect_sorted_rows(totals))] == list(
        accumulate(range(999, -1, -1))
    )


def test_running_totals_per_key_range_partition_hot_keys(cluster):
    skewed_df = cluster.range(1000).selectExpr("if(id < 900, 0, id % 3) AS key", "id")
    numbered = running_totals_per(skewed_df, "key", [0, 1], ["id"], place="1")
    assert collect_sorted_rows(numbered) == collect_sorted_rows(
        skewed_df.selectExpr("*", "row_number() OVER (PARTITION BY key ORDER BY id)")
    )
    assert get_largest_partition_fraction(numbered) < 0.2


@pytest.mark.parametrize(
    ("inclusive", "expected"), [(False, [0, 3, 7, 10]), (True, [0, 4, 8, 10])]
)
def test_levels_compute_cumulative_counts_per_threshold(spark, inclusive, expected):
    levels = Levels([7, None, 3, -1, 3, 99], inclusive=inclusive)
    totals = levels.totals(spark.range(10).select(levels.of("id"), lit(1).alias("n")))
    assert collect_sorted_rows(totals) == list(zip([-1, 3, 7, 99], expected))


def test_collect_caps_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most"):
        collect_caps(spark.range(2 * MAX_THRESHOLDS).toDF("cap"))


def test_size_estimate_approximates_broadcast_hash_table_size(spark):
    n_rows = 530_000
    lookup_df = spark.range(n_rows).selectExpr(
        "id AS src", "id + 1 AS dst", "id AS copies"
    )
    joined = (
        spark.range(9)
        .selectExpr("id AS src", "id AS dst")
        .join(broadcast(lookup_df), ["src", "dst"], "left")
    )
    assert (
        0.75
        < sum_plan_metric(joined, "BroadcastExchange", "dataSize")
        / (n_rows * row_bytes(lookup_df))
        < 1.05
    )


def test_largest_tables_use_sort_merge_join(spark):
    assert "SortMergeJoin" in final_plan(
        Ties(create_edges_df(merging(spark), "1,2 2,3 3,1")).cycles()
    )


def test_scaled_out_ranking_matches_default_and_scans_edges_twice(spark):
    n_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    edges = [
        *permutations(range(10), 2),
        *((follower, 0) for follower in range(10, 90)),
        *[(91, 90)] * 20,
        *[(92, 92)] * 20,
    ]
    edges_df = create_edges_df(scaled_out(spark), edges)
    ties = Ties(edges_df.mapInArrow(count_rows_read, edges_df.schema))
    assert n_read.value == 2 * len(edges)
    assert collect_sorted_rows(ties.rows) == collect_sorted_rows(
        Ties(create_edges_df(spark, edges)).rows
    )
    assert {(91, 20, 90, 20, 20, 0), (10, 0, 0, 98, 1, 0)} <= set(
        collect_sorted_rows(ties.rows)
    )


def test_clique_wedges_are_balanced_across_partitions(either_way):
    clique = either_way.range(120 * 120).selectExpr(
        "id DIV 120 AS src", "id % 120 AS dst"
    )
    assert get_largest_partition_fraction(Ties(clique).wedges()) < 0.16


def test_truss_peeling_does_not_rewrite_unaffected_triangles(spark, saved_sizes):
    rings = [[100 + 4 * level + i for i in range(4)] for level in range(8)]
    mesh_edges = [(ring[i], ring[i - 1]) for ring in rings for i in range(4)]
    mesh_edges += [
        (lower[i], upper[i - offset])
        for lower, upper in pairwise(rings)
        for i in range(4)
        for offset in (0, 1)
    ]
    edges = [
        *permutations(range(50), 2),
        *mesh_edges,
        *(edge[::-1] for edge in mesh_edges),
    ]
    assert collect_sorted_rows(
        cycle_truss(create_edges_df(spark, edges))
    ) == brute_force.cycle_truss(brute_force.Graph(edges))
    # Expect four large writes: undirected edges, triangles, support counts and remaining triangles.
    assert (
        len(saved_sizes) > 10
        and sum(size > 2 * len(mesh_edges) for size in saved_sizes) == 4
    )
