"""Incrementally detect added and removed triangles by searching from the changed edges."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from followgraph.functions.cycles import canonical_rotation
from followgraph.functions.times import utc_date
from followgraph.operators.edges import degree_increments, drop_self_loops
from followgraph.operators.events import (
    edge_transitions,
    event_decisions,
    follows,
    stored_decisions,
)
from followgraph.operators.triangles import triangle_count
from followgraph.scaling.joins import Joins, with_has_edge, row_bytes
from followgraph.scaling.sieves import BloomFilter
from followgraph.scaling.tiles import join_in_tiles
from followgraph.sources.scratch import Saved, save

# Approximate cost of storing and shuffling a candidate, relative to inserting one edge into a Bloom filter.
_CANDIDATE_COST = 4


def get_adjacent_edges(pairs: Saved, edges: DataFrame) -> DataFrame:
    """Return the edges that match one of the ``pairs``, end at a pair's source, or start at a pair's destination.

    The result covers every two-hop path and triangle containing one of the pairs. It takes one scan, with no shuffle
    if the pairs' endpoints or a Bloom filter of them can be broadcast. No duplicates are introduced. The result may
    include false-positive edges, each with all of its rows.
    """
    joins = Joins.over(pairs)
    # Each pair has three keys: the pair itself, its source's incoming edges, and its destination's outgoing edges.
    filter_keys = pairs.rows.selectExpr(
        "stack(3, src, dst, src, bigint(false), dst, bigint(true)) AS (vertex, way)"
    )
    if bloom_filter := joins.sieve(filter_keys, 3 * pairs.n_rows):
        return bloom_filter.sift(
            edges, ("src", "dst"), ("dst", "false"), ("src", "true")
        )
    # The role is a bitmask: 1 for a source, 2 for a destination, and 3 for both.
    endpoints = pairs.rows.selectExpr("stack(2, src, 1, dst, 2) AS (vertex, role)")
    vertex_roles = endpoints.groupBy("vertex").agg(expr("bit_or(role) AS role"))
    edges_with_roles = joins.attach(edges, vertex_roles, "src", "dst")
    is_adjacent = (
        "(src_role = 1 AND dst_role = 2) OR dst_role IN (1, 3) OR src_role IN (2, 3)"
    )
    return edges_with_roles.filter(is_adjacent).select(edges.columns)


def _choose_search_sides(seeds: Saved, graph: DataFrame, joins: Joins) -> DataFrame:
    """For each seed edge x -> y, choose the smaller set to search: the followees of y or the followers of x."""
    endpoints = seeds.rows.selectExpr(
        "src", "dst", "mark", "explode(array(src, dst)) AS vertex"
    )
    degrees = (
        joins.narrow(
            degree_increments(graph), endpoints.select("vertex"), joins.max_ids
        )
        .groupBy("vertex")
        .agg(expr("sum(n_in) AS n_in"), expr("sum(n_out) AS n_out"))
    )
    # If there are too many endpoints to prefilter by, they cannot be broadcast either, so the degree rows are counted.
    degrees, n_degree_rows = joins.measured(degrees, joins.max_ids)
    # Use one lookup for both endpoints. Separate lookups would scan the graph and aggregate its degrees twice.
    return (
        joins.attach(endpoints, degrees, "vertex", at_most=n_degree_rows)
        .groupBy("src", "dst", "mark")
        .agg(
            expr("max(if(vertex = dst, vertex_n_out, 0)) AS dst_n_out"),
            expr("max(if(vertex = src, vertex_n_in, 0)) AS src_n_in"),
        )
        .filter("dst_n_out > 0 AND src_n_in > 0")
        .selectExpr(
            "*",
            "dst_n_out <= src_n_in AS outward",
            "least(dst_n_out, src_n_in) AS n_candidates",
        )
        .selectExpr(
            "src AS x",
            "dst AS y",
            "mark",
            "outward",
            "if(outward, dst, src) AS vertex",
            "n_candidates",
        )
    )


def find_triangles_with_edges(
    seeds: Saved,
    graph: DataFrame,
    bloom_filter: BloomFilter | None = None,
    n_edges: int | None = None,
) -> DataFrame:
    """Return ``(x, y, z, min_mark, max_mark)`` for each triangle in ``graph`` that contains an edge from ``seeds``.

    ``graph`` is a materialized table of distinct edges without self-loops. ``seeds`` is a subset of those edges with
    a ``mark`` column. The search for the third vertex starts from the endpoint with fewer candidates, so the cost of
    a hub's new follower is bounded by the follower's own degree. Most candidates do not close a triangle, so large
    candidate sets are prefiltered against the graph's edges in the task that generates them. Pass ``bloom_filter``
    and ``n_edges`` to reuse an existing filter and count of those edges.
    """
    joins = Joins.over(seeds)
    adjacency = graph.selectExpr(
        "stack(2, src, true, dst, dst, false, src) AS (vertex, outward, z)"
    )
    search_sides = save(
        _choose_search_sides(seeds, graph, joins),
        n_candidates=expr("ifnull(sum(n_candidates), 0)"),
    )
    starts = search_sides.rows.drop("n_candidates")
    n_candidates = search_sides.measures["n_candidates"]
    neighbors = joins.narrow(
        adjacency, starts.select("vertex", "outward"), search_sides.n_rows
    )
    wedges = join_in_tiles(
        neighbors,
        starts,
        ["vertex", "outward"],
        joins,
        search_sides.n_rows,
        spread_by=neighbors.columns,
    )
    closing_edge = "if(outward, z, y) AS src", "if(outward, x, z) AS dst"
    candidates = wedges.filter("z <> x AND z <> y").selectExpr(
        "x", "y", "z", "mark", *closing_edge
    )
    edges = graph.select("src", "dst")
    exceeds_broadcast_limit = not joins.fits(n_candidates * row_bytes(edges))
    if exceeds_broadcast_limit and bloom_filter:
        candidates = bloom_filter.sift(candidates, edges.columns)
    elif exceeds_broadcast_limit and _CANDIDATE_COST * n_candidates > (
        n_edges := n_edges or edges.count()
    ):
        candidates = joins.narrow(candidates, edges, n_edges)
    triangles = (
        with_has_edge(save(candidates), graph, n_edges)
        .filter("has_edge")
        .withColumns(canonical_rotation())
    )
    return triangles.groupBy("x", "y", "z").agg(
        expr("min(mark) AS min_mark"), expr("max(mark) AS max_mark")
    )


def changed_triangles(transitions: Saved) -> DataFrame:
    """Compute ``triangle_changes`` from the saved ``edge_transitions`` of edges that existed before or exist now."""
    changed_edges = save(
        transitions.rows.filter("existed <> exists").selectExpr(
            "src", "dst", "exists AS mark"
        )
    )
    # A cycle with both an added and a removed edge is not a triangle in either snapshot.
    triangles = find_triangles_with_edges(changed_edges, transitions.rows).filter(
        "min_mark = max_mark"
    )
    return triangles.selectExpr(
        "x", "y", "z", "if(max_mark, 'gained', 'lost') AS change"
    )


def triangle_changes(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return ``(x, y, z, change)`` for triangles ``gained`` or ``lost`` by applying ``events``, smallest id first."""
    transitions = edge_transitions(stored_decisions(edges), event_decisions(events))
    return changed_triangles(save(transitions.filter("existed OR exists")))


def daily_triangle_growth(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Count new edges, new triangles and cumulative triangles for each UTC day with a new edge.

    An edge is dated by its first follow event, and a triangle by its latest new edge. Unfollows are ignored.
    """
    follow_events = follows(events).select(
        "src", "dst", utc_date("event_time").alias("day")
    )
    grouped_edges = (
        drop_self_loops(edges)
        .unionByName(follow_events, allowMissingColumns=True)
        .groupBy("src", "dst")
    )
    graph = save(
        grouped_edges.agg(expr("if(bool_and(day IS NOT NULL), min(day), NULL) AS mark"))
    )
    new_edges = save(graph.rows.filter("mark IS NOT NULL"))
    # The updated graph contains the stored one, so one Bloom filter can both find new triangles and count old ones.
    bloom_filter = Joins.over(graph).sieve(
        graph.rows.select("src", "dst"), graph.n_rows
    )

    additions = new_edges.rows.selectExpr(
        "mark AS event_date", "true AS is_edge"
    ).union(
        find_triangles_with_edges(new_edges, graph.rows, bloom_filter).selectExpr(
            "max_mark", "false"
        )
    )
    daily_counts = additions.groupBy("event_date").agg(
        expr("count_if(is_edge) AS n_new_edges"),
        expr("count_if(NOT is_edge) AS n_new_triangles"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    running_total = F.sum("n_new_triangles").over(Window.orderBy("event_date"))
    return daily_counts.withColumn(
        "n_triangles",
        triangle_count(edges, sieve=bloom_filter).scalar() + running_total,
    )
