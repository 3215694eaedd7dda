"""Test that batches too large to broadcast shuffle little more than the affected rows."""

from collections import Counter

from followgraph import settings
from followgraph.jobs.refreshing import refresh_triangles
from followgraph.operators.changes import daily_triangle_growth
from followgraph.operators.ties import Ties
from followgraph.scaling.joins import Joins
from followgraph.sources.keyed import write_keyed
from followgraph.streaming.follower_counts import FollowerCounts
from followgraph.streaming.replay import replay
from followgraph.streaming.triangle_alerts import TriangleAlerts
from tests import brute_force
from tests.made_up import START_TIME, write_table
from tests.support import (
    create_edges_df,
    generate_random_edges,
    collect_sorted_rows,
    short_of_room,
)

EDGES = generate_random_edges(200, 2000)
STORED, NEW = EDGES[:1400], EDGES[1400:]


def _find_triangles(edges):
    graph = brute_force.Graph(edges)
    return {
        (x, y, z)
        for x, y, z in graph.paths()
        if x < min(y, z) and (z, x) in graph.edges
    }


def _follows(session, tmp_path, edges):
    events = [
        (event_id, *edge, "follow", START_TIME, START_TIME)
        for event_id, edge in enumerate(edges)
    ]
    write_table(tmp_path / "events", "follow_events", events)
    return session.read.parquet(str(tmp_path / "events"))


def test_prefilters_table_when_keys_exceed_broadcast_limit(spark):
    session = short_of_room(spark)
    df = session.range(-50_000, 50_000).selectExpr("id AS src", "id % 3 = 0 AS outward")
    join_keys = df.filter("src % 100 = 0").selectExpr("int(src) AS src", "outward")
    filtered_rows = collect_sorted_rows(Joins(join_keys).narrow(df, join_keys, 1000))
    assert (
        set(collect_sorted_rows(join_keys)) <= set(filtered_rows)
        and len(set(filtered_rows)) == len(filtered_rows) < 3000
    )


def test_keyed_write_limits_rows_per_sort_task(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(settings.BUCKET_ROWS, "10000")
    session.conf.set(settings.TASK_ROWS, "1000")
    write_keyed(session.range(20_000), "id", 2, str(tmp_path / "table"))
    rows_per_file = Counter(
        collect_sorted_rows(
            session.read.parquet(str(tmp_path / "table")).select("_metadata.file_path")
        )
    ).values()
    assert sum(rows_per_file) == 20_000 and max(rows_per_file) < 1500


def test_follower_counts_after_large_batch(spark, tmp_path):
    session = short_of_room(spark)
    batch_edges = NEW + STORED[:50]
    job = FollowerCounts(
        session, str(tmp_path / "job"), create_edges_df(session, STORED + STORED[:9])
    )
    follower_counts, follower_deltas = (
        Counter(dst for _, dst in edges) for edges in (EDGES, NEW)
    )
    expected = sorted(
        {(dst, follower_counts[dst], follower_deltas[dst]) for _, dst in batch_edges}
    )
    assert (
        collect_sorted_rows(replay(job, [_follows(session, tmp_path, batch_edges)]))
        == expected
    )


def test_alerts_do_not_materialize_unclosed_candidates(spark, tmp_path, saved_sizes):
    session = short_of_room(spark)
    job = TriangleAlerts(
        session, str(tmp_path / "job"), create_edges_df(session, STORED)
    )
    alerts = replay(job, [_follows(session, tmp_path, NEW + STORED[:50])])
    assert collect_sorted_rows(alerts.drop("seen_at")) == sorted(
        _find_triangles(EDGES) - _find_triangles(STORED)
    )
    assert max(saved_sizes) <= len(EDGES)


def test_large_weekly_refresh_does_not_materialize_unclosed_candidates(
    spark, tmp_path, saved_sizes
):
    session = short_of_room(spark)
    (tmp_path / "edges.csv").write_text(
        "\n".join(f"{src},{dst}" for src, dst in STORED)
    )
    events = _follows(session, tmp_path, NEW)
    weekly_counts = refresh_triangles(
        session, str(tmp_path / "edges.csv"), events, str(tmp_path / "out")
    )
    n_paths = sum(x != z for x, _, z in brute_force.Graph(EDGES).paths())
    assert collect_sorted_rows(weekly_counts.drop("week_start")) == [
        (len(EDGES), n_paths, len(_find_triangles(EDGES)))
    ]
    assert max(saved_sizes) <= len(EDGES)


def test_daily_growth_does_not_materialize_unclosed_candidates(
    spark, tmp_path, saved_sizes
):
    session = short_of_room(spark)
    daily_growth = daily_triangle_growth(
        create_edges_df(session, STORED), _follows(session, tmp_path, NEW)
    )
    n_before = len(_find_triangles(STORED))
    n_after = len(_find_triangles(EDGES))
    assert collect_sorted_rows(daily_growth.drop("event_date")) == [
        (len(NEW), n_after - n_before, n_after)
    ]
    assert max(saved_sizes) <= len(EDGES)


def test_daily_growth_does_not_shuffle_open_paths_of_stored_graph(
    spark, tmp_path, monkeypatch
):
    session = short_of_room(spark)
    wedge_counts = []
    original_close = Ties.close
    monkeypatch.setattr(
        Ties,
        "close",
        lambda ties, wedges: wedge_counts.append(wedges.count())
        or original_close(ties, wedges),
    )
    daily_growth = daily_triangle_growth(
        create_edges_df(session, STORED), _follows(session, tmp_path, NEW)
    )
    n_before = len(_find_triangles(STORED))
    n_after = len(_find_triangles(EDGES))
    assert collect_sorted_rows(daily_growth.drop("event_date")) == [
        (len(NEW), n_after - n_before, n_after)
    ]
    assert n_before <= sum(wedge_counts) < 2 * n_before
