"""Uniform sampling of edges and paths, and sample-based estimates. Duplicate edges and self-loops are ignored.

Sampling hashes the seed together with ids, so results are deterministic for a given graph and seed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, pmod

from followgraph.functions.hashing import random_sort_key, uniform
from followgraph.operators.edges import two_way_arcs, drop_self_loops
from followgraph.operators.ties import LOW_DEGREE_THRESHOLD, Ties
from followgraph.scaling.joins import Joins, with_has_edge
from followgraph.scaling.running import running_totals, running_totals_per
from followgraph.sources.scratch import Saved, save

_STANDARD_ERRORS = 4
_INITIAL_CLOSURE_ESTIMATE = 1 / 64

# Upper bound on the number of wedges per first leg, given the rank of the middle vertex.
_MAX_WEDGES_SQL = f"greatest({{}}, {LOW_DEGREE_THRESHOLD})"


def sample_edges(edges: DataFrame, rate: float = 0.5, seed: int = 0) -> DataFrame:
    """Sample each distinct edge, along with all of its duplicates, with probability ``rate``.

    Unlike an id cap, this retains each triangle with probability ``rate ** 3`` regardless of its ids.
    """
    return drop_self_loops(edges).filter(uniform(seed, "src", "dst") < rate)


def _count_sampled_triangles(ties: Ties, rate: float, seed: int) -> int:
    """Count the triangles in a sample that includes each triangle's unique wedge with probability ``rate``.

    First legs are sampled before the join, in proportion to their maximum wedge count, and the resulting
    wedges are then downsampled to a uniform rate. Each sampled leg therefore yields at most one wedge on
    average, which keeps the variance of the count below twice its mean on any graph.
    """
    leg_rate = f"least(1, {rate}D * {_MAX_WEDGES_SQL})"
    first_legs = ties.rows.filter(
        uniform(seed, "high", "low") < expr(leg_rate.format("low_rank"))
    )
    wedges = ties.wedges(first_legs).filter(
        uniform(seed, "x", "y", "z") * expr(leg_rate.format("y_rank")) < rate
    )
    return ties.close(wedges).count()


def approx_triangle_count(
    edges: DataFrame, relative_error: float = 0.05, seed: int = 0
) -> DataFrame:
    """Return one row with the exact ``n_paths`` and the estimates ``est_triangles`` and ``est_closure_rate``.

    The sample grows until it contains enough triangles for ``relative_error`` to span four standard errors.
    If the graph has fewer triangles than that, the count is exact.
    """
    ties = Ties(edges)
    min_triangles = 2 * (_STANDARD_ERRORS / relative_error) ** 2
    max_wedges = (
        ties.rows.filter("down > 0")
        .selectExpr(f"sum(double({_MAX_WEDGES_SQL.format('low_rank')}))")
        .first()[0]
    )
    rate = min(1.0, min_triangles / (_INITIAL_CLOSURE_ESTIMATE * (max_wedges or 1)))
    while (
        n_sampled := _count_sampled_triangles(ties, rate, seed)
    ) < min_triangles and rate < 1:
        rate = min(1.0, rate * 1.5 * min_triangles / max(n_sampled, 100))
    return ties.accounts().selectExpr(
        "coalesce(sum(n_paths), 0) AS n_paths",
        f"{n_sampled / rate}D AS est_triangles",
        f"try_divide(3 * {n_sampled / rate}D, sum(n_paths)) AS est_closure_rate",
    )


def _sample_middle_vertices(arcs: Saved, n_draws: int, seed: int) -> DataFrame:
    """Sample global path indices and map each to its middle vertex ``y`` and its offset ``path_no`` within ``y``."""
    counts = arcs.rows.groupBy(col("src").alias("y")).agg(
        expr("count_if(against AND NOT along) AS n_fans"),
        expr("count_if(against AND along) AS n_mutual"),
        expr("count_if(along) AS n_out"),
    )
    weighted = counts.selectExpr(
        "*", "n_fans * n_out + n_mutual * (n_out - 1) AS n_paths"
    ).filter("n_paths > 0")
    middle_vertices = save(weighted, n_paths=expr("coalesce(sum(n_paths), 1)"))
    n_paths = middle_vertices.measures["n_paths"]

    # Bucketed range join of sampled indices to index ranges, with about one draw per bucket.
    bucket_width = n_paths // n_draws + 1
    ranges = running_totals(middle_vertices.rows, ["y"], stop="n_paths").selectExpr(
        "*",
        f"explode(sequence((stop - n_paths) DIV {bucket_width}, (stop - 1) DIV {bucket_width})) AS bucket",
    )
    draws = arcs.rows.sparkSession.range(1, n_draws + 1).withColumn(
        "number", pmod(random_sort_key(seed, "id"), n_paths)
    )
    draws = draws.selectExpr(
        "int(id) AS draw_no", "number", f"number DIV {bucket_width} AS bucket"
    )
    joined = ranges.join(Joins.over(arcs).sized(draws, n_draws), "bucket")
    return joined.selectExpr("*", "number - (stop - n_paths) AS path_no").filter(
        "path_no BETWEEN 0 AND n_paths - 1"
    )


def _neighbor_positions(draws: DataFrame) -> DataFrame:
    """Return ``(draw_no, y, is_start, place)``, locating each draw's two endpoints in the neighbor list of ``y``.

    Neighbors are ordered as one-way followers (``n_fans``), mutuals, then one-way followees. A one-way follower
    pairs with every followee, and a mutual with every followee except itself.
    """
    offsets = draws.selectExpr("*", "path_no - n_fans * n_out AS past_fans")
    indexed = offsets.selectExpr(
        "*",
        "if(past_fans < 0, path_no DIV n_out, n_fans + past_fans DIV (n_out - 1)) AS x_place",
        "n_fans + if(past_fans < 0, path_no % n_out, past_fans % (n_out - 1)) AS z_place",
    )
    z_index = "z_place + int(past_fans >= 0 AND z_place >= x_place)"
    return indexed.selectExpr(
        "draw_no",
        "y",
        f"stack(2, true, 1 + x_place, false, 1 + {z_index}) AS (is_start, place)",
    )


def sample_two_hop_paths(
    edges: DataFrame, n_draws: int = 10_000, seed: int = 0
) -> DataFrame:
    """Return ``(draw_no, x, y, z, is_closed)``, sampling paths of three distinct accounts uniformly with replacement.

    Each sampled index is mapped to its path arithmetically, without path enumeration or rejection sampling.
    """
    arcs = save(two_way_arcs(edges))
    joins = Joins.over(arcs, "src")
    positions = save(_neighbor_positions(_sample_middle_vertices(arcs, n_draws, seed)))

    neighbors = arcs.rows.selectExpr(
        "src AS y", "dst AS neighbor", "int(along) - int(against) AS kind"
    )
    candidates = joins.narrow(neighbors, positions.rows.select("y"), positions.n_rows)
    numbered = running_totals_per(
        candidates, "y", joins.hubs, ["kind", "neighbor"], place="1"
    )
    endpoints = numbered.join(
        joins.sized(positions.rows, positions.n_rows), ["y", "place"]
    ).groupBy("draw_no", "y")
    closing = endpoints.agg(
        expr("min_by(neighbor, is_start) AS src"),
        expr("max_by(neighbor, is_start) AS dst"),
    )
    flagged = with_has_edge(save(closing), arcs.rows.filter("along"))
    return flagged.selectExpr(
        "draw_no", "dst AS x", "y", "src AS z", "has_edge AS is_closed"
    )
