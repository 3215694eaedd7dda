"""Connected components of the graph. Duplicate edges and self-loops are ignored.

The iteration count is logarithmic in the length of a chain, and every loop runs to convergence.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
)

from followgraph.functions.cycles import explode_triangle_edges
from followgraph.functions.hashing import random_sort_key
from followgraph.operators.cores import prune_dead_ends
from followgraph.operators.distances import BidirectionalSearch
from followgraph.operators.edges import linked_pairs, vertices
from followgraph.operators.ties import Ties
from followgraph.scaling.joins import Joins
from followgraph.scaling.relay import Relay, own
from followgraph.sources.scratch import Saved, compact_partitions, save, replace_saved

_STEPS_PER_JUMP = 4


def _undirected_edges(edges: DataFrame) -> DataFrame:
    return linked_pairs(edges).selectExpr("low_id AS src", "high_id AS dst")


def _min_neighbor_labels(edges: DataFrame, by_id: bool) -> DataFrame:
    """Label each ``vertex`` with the minimum of itself and its neighbors, ordered by id or by a random sort key."""
    by_vertex = edges.selectExpr(
        "src", "dst", "explode(array(src, dst)) AS vertex"
    ).groupBy("vertex")
    if by_id:
        return by_vertex.agg(expr("min(src) AS label"))
    src_key = random_sort_key(0, "src")
    dst_key = random_sort_key(0, "dst")
    min_endpoint = when(src_key < dst_key, col("src")).otherwise(col("dst"))
    return by_vertex.agg(min_by(min_endpoint, least(src_key, dst_key)).alias("label"))


def connected_labels(edges: DataFrame, max_edges: int = 1 << 63) -> DataFrame:
    """Return ``(vertex, label)``, with one label per weakly connected component.

    Each iteration merges every vertex into a neighbor and continues on the contracted graph (Boegeholz, Brand
    and Todor, "In-database connected component analysis", 2020). The first iteration orders by id, since old
    accounts tend to be central. Later ones order by hash, which halves even a chain of sorted ids.
    ``max_edges`` is an upper bound on the edge count, if known.
    """
    graph = save(compact_partitions(_undirected_edges(edges), max_edges))
    contractions = []
    while graph.n_rows or not contractions:
        joins = Joins.over(graph)
        leaders, n_leaders = joins.measured(
            _min_neighbor_labels(graph.rows, by_id=not contractions), joins.max_ids
        )
        merged = joins.attach(graph.rows, leaders, "src", "dst", at_most=n_leaders)
        graph = save(
            compact_partitions(
                _undirected_edges(
                    merged.selectExpr("src_label AS src", "dst_label AS dst")
                ),
                graph.n_rows,
            )
        )
        contractions.append((leaders, n_leaders))

    labels, n_labels = contractions.pop()
    for leaders, n_leaders in reversed(contractions):
        prev_level = leaders.withColumnRenamed("label", "leader")
        resolved = Joins(prev_level.select("leader"), n_leaders).attach(
            prev_level, labels, "leader", at_most=n_labels
        )
        labels = resolved.selectExpr(
            "vertex", "coalesce(leader_label, leader) AS label"
        )
        n_labels = n_leaders
    return labels


def assign_group_ids(labels: DataFrame, id_col: str) -> DataFrame:
    """Convert ``(vertex, label)`` to ``(vertex, <id_col>, n_members)``, identifying groups by their minimum vertex."""
    members = save(labels)
    joins = Joins.over(members, "label")
    groups = members.rows.groupBy("label").agg(
        expr(f"min(vertex) AS {id_col}"), expr("count(*) AS n_members")
    )
    groups, n_groups = joins.measured(groups, members.n_rows)
    return joins.lookup(members.rows, groups, "label", at_most=n_groups).select(
        "vertex", id_col, "n_members"
    )


def weak_components(edges: DataFrame) -> DataFrame:
    """Return the weakly connected components as ``(vertex, component, n_members)``."""
    return assign_group_ids(connected_labels(edges), "component")


def _propagate_reachability_labels(
    relay: Relay, labels: DataFrame, seed: int
) -> DataFrame:
    def min_label(label_col: str, direction_col: str) -> Column:
        return min_by(
            label_col,
            when(expr(f"is_own OR {direction_col}"), random_sort_key(seed, label_col)),
        )

    ancestor = min_label("ancestor", "along")
    descendant = min_label("descendant", "against")
    has_changed = (ancestor != own("ancestor")) | (descendant != own("descendant"))
    messages = relay.send(labels.select("vertex", "ancestor", "descendant")).groupBy(
        "vertex"
    )
    return messages.agg(
        has_changed.alias("moved"),
        ancestor.alias("ancestor"),
        descendant.alias("descendant"),
    )


def _compute_reachability_labels(arcs: Saved, seed: int) -> Saved:
    """Label each ``vertex`` with its minimum ``ancestor`` and ``descendant`` under a seeded random ordering."""
    labels = save(
        vertices(arcs.rows).selectExpr(
            "vertex", "vertex AS ancestor", "vertex AS descendant"
        )
    )
    propagated = labels.rows
    with Relay(arcs, labels) as relay:
        while True:
            for _ in range(_STEPS_PER_JUMP):
                propagated = _propagate_reachability_labels(relay, propagated, seed)
            labels = relay.save(propagated, moved=F.max("moved"))
            if not labels.measures["moved"]:
                return labels
            # Pointer jumping: reachability is transitive, so labels can advance many hops along a cycle at once.
            joins, current = Joins.over(
                labels, "ancestor", "descendant"
            ), labels.rows.drop("moved")
            jumped = joins.attach(
                current, current, "ancestor", "descendant", at_most=labels.n_rows
            )
            propagated = jumped.selectExpr(
                "vertex",
                "ancestor_ancestor AS ancestor",
                "descendant_descendant AS descendant",
            )


def _filter_cycle_candidates(
    arcs: DataFrame, labels: DataFrame, n_accounts: int
) -> Saved:
    """Keep the arcs that can lie on a cycle among vertices with identical values in ``labels``."""
    joins = Joins(arcs.select("src"))
    if vertex_filter := joins.sieve(labels.select("vertex"), n_accounts):
        arcs = vertex_filter.sift(vertex_filter.sift(arcs, ["src"]), ["dst"])
    labeled_arcs = joins.attach(arcs, labels, "src", "dst", at_most=n_accounts)
    labels_match = " AND ".join(
        f"src_{name} = dst_{name}" for name in labels.columns if name != "vertex"
    )
    internal_arcs = save(labeled_arcs.filter(labels_match).select(*arcs.columns))
    return (
        replace_saved(internal_arcs, prune_dead_ends(internal_arcs))
        if internal_arcs.n_rows
        else internal_arcs
    )


def strong_components(edges: DataFrame) -> DataFrame:
    """Return the strongly connected components as ``(vertex, component, n_members)``.

    One forward-backward search from the vertex with the largest degree product extracts the giant component.
    The remainder is repeatedly pruned to its cycles and split by minimum ancestor and descendant, which all
    members of a component share, until no edges remain. All small components are processed in parallel.
    """
    search = BidirectionalSearch(edges)
    pivot = search.top_account("double(n_followers) * n_followees")
    flag_exprs = (
        "hops_from IS NOT NULL AS is_downstream",
        "hops_to IS NOT NULL AS is_upstream",
    )
    reachability = save(search.distances(pivot).selectExpr("vertex", *flag_exprs))
    is_giant = expr("is_downstream AND is_upstream")
    assignments = [
        reachability.rows.select(
            "vertex", when(is_giant, lit(pivot).cast("bigint")).alias("label")
        )
    ]

    remaining = _filter_cycle_candidates(
        search.arcs(), reachability.rows.filter(~is_giant), reachability.n_rows
    )
    while remaining.n_rows:
        labels = _compute_reachability_labels(remaining, seed=len(assignments))
        assignments.append(
            labels.rows.filter("ancestor = descendant").select("vertex", "ancestor")
        )
        remaining = _filter_cycle_candidates(
            remaining.rows,
            labels.rows.filter("ancestor <> descendant").drop("moved"),
            labels.n_rows,
        )

    labeled = (
        reduce(DataFrame.union, assignments)
        .groupBy("vertex")
        .agg(expr("coalesce(max(label), vertex) AS label"))
    )
    return assign_group_ids(labeled, "component")


def triangle_communities(edges: DataFrame) -> DataFrame:
    """Return the minimum edge and the vertex, edge and triangle counts of each group of edge-connected triangles.

    Triangles that share an edge are linked to the one with the smallest id rather than pairwise.
    """
    triangles = save(
        Ties(edges)
        .cycles()
        .select("x", "y", "z", monotonically_increasing_id().alias("triangle"))
    )
    triangle_edges = triangles.rows.select("triangle", explode_triangle_edges())
    edge_stats = save(
        triangle_edges.groupBy("src", "dst").agg(
            expr("min(triangle) AS first"), expr("count(*) AS n_uses")
        )
    )
    shared_edges = edge_stats.rows.filter("n_uses > 1").drop("n_uses")
    links = Joins.over(triangles, "x", "y", "z").lookup(
        triangle_edges, shared_edges, "src", "dst", at_most=edge_stats.n_rows
    )
    labels = connected_labels(links.selectExpr("triangle AS src", "first AS dst")).toDF(
        "first", "label"
    )

    labeled_edges = edge_stats.rows.join(
        Joins.over(edge_stats).sized(labels, triangles.n_rows), "first", "left"
    )
    # Grouping by src covers all vertices, since each vertex of a triangle is the source of one of its edges.
    by_account = labeled_edges.groupBy(
        expr("coalesce(label, first) AS label"), "src"
    ).agg(
        expr("min(dst) AS dst"),
        expr("count(*) AS n_edges"),
        expr("sum(n_uses) AS n_uses"),
    )
    communities = by_account.groupBy("label").agg(
        expr("min(src) AS first_src"),
        expr("min_by(dst, src) AS first_dst"),
        expr("count(*) AS n_vertices"),
        expr("sum(n_edges) AS n_edges"),
        expr("sum(n_uses) DIV 3 AS n_triangles"),
    )
    return communities.drop("label")
