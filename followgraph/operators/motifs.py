"""Graph motif counts: the triad census and directed 4-cycles. Duplicate edges and self-loops are ignored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    element_at,
    expr,
    posexplode,
    sort_array,
)

from followgraph.operators.ties import Ties, outranks
from followgraph.scaling.tiles import join_in_tiles
from followgraph.sources.tables import literal_table

# Standard MAN codes for open triads, keyed by the sorted types of the two ties at the center vertex.
OPEN_TRIADS = {
    ("out", "out"): "021D",
    ("in", "in"): "021U",
    ("in", "out"): "021C",
    ("in", "mutual"): "111D",
    ("mutual", "out"): "111U",
    ("mutual", "mutual"): "201",
}

# Standard MAN codes for closed triads, keyed by the sorted open-triad codes of their three wedges.
CLOSED_TRIADS = {
    ("021C", "021D", "021U"): "030T",
    ("021C", "021C", "021C"): "030C",
    ("021D", "111D", "111D"): "120D",
    ("021U", "111U", "111U"): "120U",
    ("021C", "111D", "111U"): "120C",
    ("111D", "111U", "201"): "210",
    ("201", "201", "201"): "300",
}


def _lookup_triad_code(
    codes: dict[tuple[str, ...], str], key_cols: list[Column]
) -> Column:
    entries = ", ".join(f"'{' '.join(key)}', '{code}'" for key, code in codes.items())
    return element_at(
        expr(f"map({entries})"), array_join(sort_array(array(*key_cols)), " ")
    )


def _open_triad_code(center: str) -> Column:
    tie_type_template = (
        "CASE WHEN NOT {1}{0} THEN 'out' WHEN NOT {0}{1} THEN 'in' ELSE 'mutual' END"
    )
    return _lookup_triad_code(
        OPEN_TRIADS,
        [
            expr(tie_type_template.format(center, other))
            for other in "xyz"
            if other != center
        ],
    )


def _pair_count_sql(type_a: str, type_b: str) -> str:
    return (
        f"n_{type_a} * (n_{type_a} - 1) DIV 2"
        if type_a == type_b
        else f"n_{type_a} * n_{type_b}"
    )


def triad_census(edges: DataFrame) -> DataFrame:
    """Return ``(pattern, n_triads)`` for the 13 connected triad types.

    Only closed triads are enumerated. Open triads are counted by deriving the number of wedges (pairs of ties
    at a vertex) from the degrees and subtracting the wedges of closed triads.
    """
    ties = Ties(edges)
    tie_counts = ties.accounts().selectExpr(
        "n_followers - n_mutual AS n_in", "n_followees - n_mutual AS n_out", "n_mutual"
    )
    wedge_counts = tie_counts.selectExpr(
        *(
            f"sum({_pair_count_sql(*key)}) AS `{code}`"
            for key, code in OPEN_TRIADS.items()
        )
    )

    edge_flags = [
        expr(f"{edge} > 0 AS {edge}") for edge in ("xy", "yx", "yz", "zy", "zx", "xz")
    ]
    closed_counts = ties.triads().groupBy(*edge_flags).agg(expr("count(*) AS n"))
    wedge_codes = [_open_triad_code(center) for center in "xyz"]
    contributions = closed_counts.select(
        "n",
        posexplode(
            array(_lookup_triad_code(CLOSED_TRIADS, wedge_codes), *wedge_codes)
        ).alias("place", "pattern"),
    )

    codes = [*OPEN_TRIADS.values(), *CLOSED_TRIADS.values()]
    return (
        literal_table(
            edges.sparkSession,
            [(code, 0) for code in codes],
            "pattern string, n bigint",
        )
        .union(wedge_counts.unpivot([], None, "pattern", "n"))
        .union(contributions.selectExpr("pattern", "if(place = 0, n, -n)"))
        .groupBy("pattern")
        .agg(expr("sum(n) AS n_triads"))
    )


def four_cycle_count(edges: DataFrame) -> DataFrame:
    """Return a single row with ``n_cycles``, the number of simple directed 4-cycles up to rotation.

    Cycles are counted at their highest-ranked vertex, as paths to the opposite vertex times return paths through
    a different intermediate vertex. Path counts are multiplied instead of joining the paths, and no path goes
    from a lower-ranked vertex through a hub (Chiba and Nishizeki, 1985).
    """
    ties = Ties(edges)
    oriented_ties = ties.rows.selectExpr(
        "low AS vertex", "high AS top", "high_rank AS top_rank", "up", "down"
    )
    wedges = (
        join_in_tiles(
            ties.ends(),
            oriented_ties,
            ["vertex"],
            ties.joins,
            ties.n_rows,
            spread_by=["neighbor"],
        )
        .filter(outranks("top", "neighbor"))
        .selectExpr(
            "top",
            "neighbor",
            "down > 0 AND n_out > 0 AS leaves",
            "n_in > 0 AND up > 0 AS returns",
        )
        .filter("leaves OR returns")
    )
    per_pair = wedges.groupBy("top", "neighbor").agg(
        expr(
            "count_if(leaves) * count_if(returns) - count_if(leaves AND returns) AS n_cycles"
        )
    )
    return per_pair.selectExpr("coalesce(sum(n_cycles), 0) AS n_cycles")
