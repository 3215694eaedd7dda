"""Test that a batch of follows retains only edges that can close a triangle with it and avoids redundant scans."""

import pytest

from followgraph import settings
from followgraph.jobs.tables import open_append_only_edge_table
from followgraph.operators.changes import get_adjacent_edges, find_triangles_with_edges
from followgraph.plans import streams
from followgraph.sources.scratch import save
from followgraph.sources.tables import EVENT_SCHEMA
from followgraph.streaming.triangle_alerts import TriangleAlerts
from tests import brute_force
from tests.made_up import START_TIME, write_tables
from tests.support import (
    as_configured,
    assert_matches_reference_sql,
    create_edges_df,
    generate_random_edges,
    collect_sorted_rows,
    scaled_out,
    short_of_room,
)

EDGES = generate_random_edges(200, 2000)


def _with_read_counter(df):
    """Return an instrumented ``df`` and an accumulator that counts the rows read from it."""
    n_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), n_read


@pytest.mark.parametrize("configure", [as_configured, short_of_room, scaled_out])
def test_adjacent_edges_prune_other_out_edges_of_source(spark, configure):
    session = configure(spark)
    pairs = [(i, 100 + i) for i in range(-20, 20)]
    expected = [
        edge
        for x, y in pairs
        for edge in ((x, y), (x, y), (y, 1000 + y), (2000 + x, x))
    ]
    irrelevant = [(x, 3000 + i) for x, _ in pairs for i in range(10)]
    actual = collect_sorted_rows(
        get_adjacent_edges(
            save(create_edges_df(session, pairs)),
            create_edges_df(session, expected + irrelevant),
        )
    )
    assert [edge for edge in actual if edge not in irrelevant] == sorted(expected)
    assert len(actual) - len(expected) < len(irrelevant) / 10


@pytest.mark.parametrize(
    ("configure", "n_scans"), [(as_configured, 3), (short_of_room, 5)]
)
def test_graph_is_scanned_once_per_search_step(spark, configure, n_scans):
    """Expect one scan each for degrees, candidates and closing edges, plus tiling and prefiltering on large graphs."""
    session = configure(spark)
    edges_df, n_read = _with_read_counter(save(create_edges_df(session, EDGES)).rows)
    seed_edges = save(
        create_edges_df(session, EDGES[1400:]).selectExpr("*", "true AS mark")
    )
    actual = collect_sorted_rows(
        find_triangles_with_edges(seed_edges, edges_df, n_edges=len(EDGES)).select(
            "x", "y", "z"
        )
    )
    assert actual == sorted(
        set(brute_force.Graph(EDGES).triangles)
        - set(brute_force.Graph(EDGES[:1400]).triangles)
    )
    assert n_read.value == n_scans * len(EDGES)


def test_both_edge_table_layouts_share_one_scratch_copy(spark, tmp_path, saved_sizes):
    session = spark.newSession()
    session.conf.set(settings.BUCKET_ROWS, "600")
    (tmp_path / "inbox").mkdir()
    job = TriangleAlerts(
        session, str(tmp_path / "job"), create_edges_df(session, EDGES)
    )
    job.run(session.readStream.schema(EVENT_SCHEMA).parquet(str(tmp_path / "inbox")))
    edges_by_dst = open_append_only_edge_table(
        session, str(tmp_path / "job" / "EdgesByDst"), keyed_by="dst"
    )
    assert (collect_sorted_rows(edges_by_dst.read()), edges_by_dst.n_buckets()) == (
        sorted(EDGES),
        4,
    )
    assert saved_sizes == [len(EDGES)]


@pytest.mark.parametrize(
    "stored", [[], [(1, 2), (1, 2), (2, 2), (None, 1), (2, None), (2, -3), (0, 1)]]
)
def test_alerts_handle_nulls_duplicates_self_loops_and_empty_graph(
    spark, tmp_path, stored
):
    pairs = [
        (-3, 1),
        (-3, 1),
        (1, 2),
        (2, 0),
        (0, 1),
        (1, 1),
        (None, 2),
        (2, None),
        (7, 8),
    ]
    events = [
        (event_id, *pair, "follow", START_TIME, START_TIME)
        for event_id, pair in enumerate(pairs)
    ]
    write_tables(
        tmp_path, {"follow_edges": stored, "follow_events": events + events[:2]}
    )
    alerts = streams.stream_triangle_alerts(spark, str(tmp_path)).toArrow()
    assert alerts.num_rows == (2 if stored else 1)
    assert_matches_reference_sql(alerts, streams.STREAM_TRIANGLE_ALERTS_SQL, tmp_path)
