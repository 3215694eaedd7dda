"""Cycle core and truss subgraphs, computed by iterative pruning. Duplicate edges and self-loops are ignored.

Every loop runs to convergence, with no iteration limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from followgraph.functions.cycles import explode_triangle_edges
from followgraph.operators.edges import two_way_arcs
from followgraph.operators.ties import Ties
from followgraph.scaling.joins import Joins
from followgraph.sources.scratch import Saved, save, replace_saved

# Rewrite the triangles and recompute support only once this fraction of the edges is below the support threshold.
_REWRITE_SHARE = 0.1


def _init_pointers(arcs: Saved) -> DataFrame:
    """Return forward and backward pointers ``(vertex, forward, next)`` for each vertex without a mutual follow.

    A placeholder row with a null ``next`` keeps the vertex in the table after its other rows are removed.
    """
    joins = Joins.over(arcs, "src")
    accounts = arcs.rows.groupBy("src").agg(
        expr("bool_or(along AND against) AS is_mutual")
    )
    candidates, n_candidates = joins.measured(
        accounts.filter("NOT is_mutual").select("src"), arcs.n_rows
    )
    candidate_arcs = joins.lookup(
        arcs.rows, candidates, "src", how="left_semi", at_most=n_candidates
    )
    placeholders = candidates.selectExpr("src", "NULL", "NULL")
    return candidate_arcs.selectExpr(
        "src AS vertex", "along AS forward", "dst AS next"
    ).union(placeholders)


def _best_next_hops(pointers: DataFrame) -> DataFrame:
    """Return the next hop ``ahead`` and ``behind`` for each ``vertex`` that may still be pruned; null at a dead end.

    The next hop is the pointer target if it is unique, and otherwise the vertex itself. A vertex that points to
    itself in both directions is known to lie on an infinite walk and is excluded.
    """
    next_hop_template = "if(min({0}) <> max({0}), vertex, min({0})) AS {1}"
    return (
        pointers.groupBy("vertex")
        .agg(
            expr(next_hop_template.format("if(forward, next, NULL)", "ahead")),
            expr(next_hop_template.format("if(forward, NULL, next)", "behind")),
            expr(
                "bool_or(next <=> vertex AND forward) AND bool_or(next <=> vertex AND NOT forward) AS is_endless"
            ),
        )
        .filter("NOT is_endless")
    )


def _advance_pointers(pointers: Saved) -> DataFrame:
    """Run one round of pointer jumping.

    Pointers to dead ends are dropped, vertices with a single next hop are skipped, and pointers to vertices
    on an infinite walk become self-loops.
    """
    joins = Joins.over(pointers, "vertex", "next")
    next_hops, max_rows = joins.measured(
        _best_next_hops(pointers.rows), pointers.n_rows
    )
    active = joins.lookup(
        pointers.rows.filter("next IS NOT NULL"),
        next_hops,
        "vertex",
        how="left_semi",
        at_most=max_rows,
    )
    advanced = joins.attach(active, next_hops, "next", at_most=max_rows).selectExpr(
        "vertex",
        "forward",
        "if(next_is_endless IS NULL, vertex, if(forward, next_ahead, next_behind)) AS next",
    )
    return advanced.filter("next IS NOT NULL").union(
        next_hops.selectExpr("vertex", "NULL", "NULL")
    )


def prune_dead_ends(arcs: Saved) -> DataFrame:
    """Keep the ``two_way_arcs`` whose endpoints have an infinite walk both forward and backward.

    A mutual follow provides such a walk, so only the other vertices are checked, each until it is known to
    lead to vertices that have one. Pointer jumping halves a dangling chain in every iteration.
    """
    pointers = save(_init_pointers(arcs))
    while pointers.n_rows:
        n_before = pointers.n_rows
        pointers = replace_saved(pointers, _advance_pointers(pointers))
        if pointers.n_rows == n_before:
            break

    joins, remaining = Joins.over(arcs), arcs.rows
    dead_ends = (
        _best_next_hops(pointers.rows)
        .filter("ahead IS NULL OR behind IS NULL")
        .select("vertex")
    )
    dead_ends, n_dead_ends = joins.measured(dead_ends, pointers.n_rows)
    for endpoint in ("dst", "src"):
        remaining = joins.lookup(
            remaining,
            dead_ends.toDF(endpoint),
            endpoint,
            how="left_anti",
            at_most=n_dead_ends,
        )
    return remaining


def cycle_core(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, in_degree, out_degree)`` for the largest subgraph with no zero in-degree or out-degree."""
    core = prune_dead_ends(save(two_way_arcs(edges))).groupBy(
        col("src").alias("vertex")
    )
    return core.agg(
        expr("count_if(against) AS in_degree"), expr("count_if(along) AS out_degree")
    )


def _count_edge_support(triangles: DataFrame) -> DataFrame:
    return (
        triangles.select(explode_triangle_edges())
        .groupBy("src", "dst")
        .agg(expr("count(*) AS n_triangles"))
    )


def _propagate_weak_edges(
    triangles: Saved,
    support: Saved,
    joins: Joins,
    weak_edges: Saved,
    min_triangles: int,
) -> DataFrame:
    """Return the edges with support below ``min_triangles`` once the triangles on ``weak_edges`` are removed.

    The result includes ``weak_edges``. The triangle and support tables are only scanned; aggregation is limited
    to triangles that contain a weak edge.
    """
    triangle_edges = triangles.rows.select("*", explode_triangle_edges())
    removed = joins.lookup(
        triangle_edges,
        weak_edges.rows,
        "src",
        "dst",
        how="left_semi",
        at_most=weak_edges.n_rows,
    )
    lost_support = _count_edge_support(
        removed.select("x", "y", "z").distinct()
    ).withColumnRenamed("n_triangles", "n_lost")
    # Size bound: each edge had fewer than min_triangles triangles left when it became weak, each with three edges.
    affected = support.rows.join(
        joins.sized(lost_support, 3 * min_triangles * weak_edges.n_rows), ["src", "dst"]
    )
    return affected.filter(f"n_triangles - n_lost < {min_triangles}").select(
        "src", "dst"
    )


def cycle_truss(edges: DataFrame, min_triangles: int = 2) -> DataFrame:
    """Return ``(src, dst, n_triangles)`` for the largest subgraph with at least ``min_triangles`` triangles per edge.

    Triangles are enumerated once. Each inner iteration then extends the set of weak edges (those below the
    threshold) and writes only that set.
    """
    if min_triangles < 1:
        raise ValueError("min_triangles must be at least 1")
    triangles = save(Ties(edges).cycles().select("x", "y", "z"))
    converged = False
    while triangles.n_rows and not converged:
        joins = Joins.over(triangles, "x", "y", "z")
        support = save(_count_edge_support(triangles.rows))
        weak_edges = save(
            support.rows.filter(f"n_triangles < {min_triangles}").select("src", "dst")
        )
        converged = not weak_edges.n_rows
        while not converged and weak_edges.n_rows < _REWRITE_SHARE * support.n_rows:
            n_before = weak_edges.n_rows
            weak_edges = replace_saved(
                weak_edges,
                _propagate_weak_edges(
                    triangles, support, joins, weak_edges, min_triangles
                ),
            )
            converged = weak_edges.n_rows == n_before
        remaining = triangles.rows
        for edge_cols in ("xy", "yz", "zx"):
            remaining = joins.lookup(
                remaining,
                weak_edges.rows.toDF(*edge_cols),
                *edge_cols,
                how="left_anti",
                at_most=weak_edges.n_rows,
            )
        triangles = replace_saved(triangles, remaining)
        support.discard()
        weak_edges.discard()
    return _count_edge_support(triangles.rows)
