"""Test that large-graph paths are generated in bounded partitions and sorted for better compression."""

from collections import defaultdict

from pyspark.sql.functions import spark_partition_id

from followgraph import settings
from followgraph.operators.paths import two_hop_paths
from tests.support import create_edges_df, generate_random_edges, short_of_room

EDGES = generate_random_edges(100, 1000)


def test_paths_are_sorted_per_middle_vertex(spark):
    actual = defaultdict(list)
    for x, y, z in two_hop_paths(
        create_edges_df(short_of_room(spark), EDGES)
    ).collect():
        actual[y].append((x, z))
    expected = defaultdict(list)
    for x, y in sorted(EDGES):
        expected[y] += sorted((x, z) for middle, z in EDGES if middle == y)
    assert actual == expected


def test_partition_count_scales_with_edge_count(spark):
    session = short_of_room(spark)
    session.conf.set(settings.TASK_ROWS, "100")
    partition_ids = two_hop_paths(create_edges_df(session, EDGES)).select(
        spark_partition_id()
    )
    assert len(set(partition_ids.collect())) > 2 * settings.shuffle_partitions(session)
