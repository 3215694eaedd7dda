"""Two-hop paths x -> y -> z.

A path pairs an incoming edge of ``y`` with an outgoing one. Duplicate edges multiply the path count, round trips
are included, and a self-loop pairs with itself. Counts are derived from degrees; paths are enumerated only when
they are the output.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from followgraph import settings
from followgraph.operators.edges import as_edges, cap_edges, degrees, edge_multiplicity
from followgraph.scaling.copies import expand_copies, split_copies
from followgraph.scaling.ends import totals_by_ends
from followgraph.scaling.joins import Joins, Strategy
from followgraph.scaling.tiles import join_in_tiles
from followgraph.sources.scratch import Saved, save

_COPIES_PER_CHUNK = 32


def two_hop_counts_by_vertex(edges: DataFrame) -> DataFrame:
    """Count the paths through each vertex, returning ``(vertex, n_paths)``."""
    return degrees(edges).selectExpr("vertex", "in_degree * out_degree AS n_paths")


def two_hop_count(edges: DataFrame, cap: int | None = None) -> DataFrame:
    """Return a single row with the exact path count, ``n_paths``, using one group-by and no join."""
    return two_hop_counts_by_vertex(cap_edges(edges, cap)).selectExpr(
        "coalesce(sum(n_paths), 0) AS n_paths"
    )


def _chunk_duplicate_edges(edges: DataFrame) -> Saved:
    """Return ``(src, dst, copies, skipped)`` per distinct edge, splitting heavily duplicated edges across rows."""
    return save(
        split_copies(
            edge_multiplicity(edges).withColumnRenamed("multiplicity", "copies"),
            _COPIES_PER_CHUNK,
        )
    )


def two_hop_paths(edges: DataFrame, strategy: Strategy = "auto") -> DataFrame:
    """Return ``(x, y, z)`` for every path. Skewed join keys and heavily duplicated edges are split across tasks."""
    chunks = _chunk_duplicate_edges(edges)
    first_hop = chunks.rows.toDF("x", "y", "xy", "piece")
    second_hop = chunks.rows.toDF("y", "z", "yz", "other_piece")
    joins = Joins(chunks.rows.select("src", "dst"), chunks.n_rows, strategy)
    paths = join_in_tiles(
        first_hop,
        second_hop,
        ["y"],
        joins,
        chunks.n_rows,
        spread_by=first_hop.columns,
        weights=("xy", "yz"),
        n_tasks=settings.n_tasks_for(edges.sparkSession, 2 * chunks.n_rows),
        ordered=True,
    )
    return expand_copies(paths.selectExpr("x", "y", "z", "xy * yz AS copies"))


def open_paths(paths: DataFrame) -> DataFrame:
    """Keep the paths whose start and end vertices differ."""
    return paths.filter("x <> z")


def closed_paths(
    paths: DataFrame, edges: DataFrame, strategy: Strategy = "auto"
) -> DataFrame:
    """Keep the stored ``paths`` that have a closing edge z -> x. Duplicate closing edges do not add rows.

    To get every closed path of a graph, use ``all_closed_paths``, which is far cheaper as it skips open paths.
    """
    closing_edges = save(as_edges(edges).distinct())
    joins = Joins(paths.select("z", "x"), strategy=strategy)
    closed = joins.lookup(
        paths,
        closing_edges.rows.toDF("z", "x"),
        "z",
        "x",
        how="left_semi",
        at_most=closing_edges.n_rows,
    )
    return closed.select(*paths.columns)


def _count_paths_per_pair(path_endpoints: DataFrame, edges: DataFrame) -> DataFrame:
    candidate_edges = path_endpoints.selectExpr(
        "z AS src", "x AS dst", "copies", "false AS is_edge"
    )
    tagged = candidate_edges.union(edges.selectExpr("src", "dst", "0L", "true"))
    return tagged.groupBy("src", "dst").agg(
        expr("sum(copies) AS n_paths"), expr("bool_or(is_edge) AS has_edge")
    )


def closing_pairs(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, n_paths, has_edge)``: how many ``paths`` each edge would close, and whether it exists."""
    return _count_paths_per_pair(
        paths.selectExpr("x", "z", "1L AS copies"), as_edges(edges)
    )


def count_closed(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Return a single row with ``n_closed_paths``, the row count of ``closed_paths``, scanning ``paths`` once."""
    closing_edges = as_edges(edges).toDF("z", "x")
    joins = Joins(closing_edges)
    pairs = closing_pairs(
        joins.narrow(paths, closing_edges.distinct(), joins.n_rows), edges
    )
    return pairs.selectExpr(
        "coalesce(sum(n_paths) FILTER (WHERE has_edge), 0) AS n_closed_paths"
    )


def all_closing_pairs(edges: DataFrame) -> DataFrame:
    """Compute ``closing_pairs`` for all open paths of a graph, counting duplicate paths without enumerating them."""
    edge_counts = save(edge_multiplicity(edges))
    first_hop = edge_counts.rows.toDF("x", "y", "xy")
    second_hop = edge_counts.rows.toDF("y", "z", "yz")
    agg_exprs = expr("sum(if(is_path, xy * yz, 0)) AS n_paths"), expr(
        "bool_or(NOT is_path) AS has_edge"
    )
    closing_edges = edge_counts.rows.selectExpr("dst AS x", "src AS z")
    pairs = totals_by_ends(
        first_hop,
        second_hop,
        Joins.over(edge_counts),
        edge_counts.n_rows,
        *agg_exprs,
        beside=closing_edges,
    )
    return pairs.selectExpr("z AS src", "x AS dst", "n_paths", "has_edge")


def longer_path_counts(edges: DataFrame, max_hops: int = 5) -> DataFrame:
    """Return ``(hops, n_paths)``: the exact number of walks of each length, as ``decimal(38,0)``.

    Each hop propagates one count per vertex: the number of walks ending there. Decimal arithmetic is slow, so
    it is used only from the hop where a per-vertex count could overflow 64 bits.
    """
    edge_counts = save(
        edge_multiplicity(edges), most=expr("coalesce(max(multiplicity), 0)")
    )
    joins = Joins.over(edge_counts, "src")
    total_sql = "coalesce(sum(CAST(n_paths AS decimal(38,0))), 0)"
    incoming = edge_counts.rows.selectExpr("dst", "multiplicity AS n_paths")
    totals = []
    for hops in range(1, max_hops):
        by_endpoint = incoming.groupBy(col("dst").alias("src")).agg(
            expr("sum(n_paths) AS n_paths")
        )
        walk_counts = save(by_endpoint, total=expr(total_sql))
        totals.append(
            walk_counts.rows.selectExpr(f"{hops} AS hops", f"{total_sql} AS n_paths")
        )
        count_type = (
            "bigint"
            if int(walk_counts.measures["total"]) * edge_counts.measures["most"] < 2**63
            else "decimal(38,0)"
        )
        extended = joins.lookup(
            edge_counts.rows, walk_counts.rows, "src", at_most=walk_counts.n_rows
        )
        incoming = extended.selectExpr(
            "dst", f"CAST(n_paths AS {count_type}) * multiplicity AS n_paths"
        )
    return reduce(
        DataFrame.union,
        [
            *totals,
            incoming.selectExpr(f"{max_hops} AS hops", f"{total_sql} AS n_paths"),
        ],
    )
