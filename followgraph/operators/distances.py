"""Hop distances to and from one account. Repeats and self-loops are ignored."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from followgraph.operators.edges import two_way_arcs, vertices
from followgraph.operators.paths import two_hop_count
from followgraph.scaling.joins import Joins
from followgraph.scaling.relay import Relay
from followgraph.scaling.tiles import join_in_tiles
from followgraph.sources.scratch import Saved, save, replace_saved

_STEPS_PER_SAVE = 8
_MIN_SHORTCUT_BUDGET = 4_000_000

_SHORTEST = ("min(hops_from) AS hops_from", "min(hops_to) AS hops_to")
_HAS_LENGTH = "length_from IS NOT NULL OR length_to IS NOT NULL"


def _expand_frontier(relay: Relay, known: DataFrame, horizon: int) -> DataFrame:
    """Extend the distances that are ``known`` up to ``horizon``. Only news is passed on."""
    offers = relay.send(
        known.filter("hops_from IS NOT NULL OR hops_to IS NOT NULL")
    ).selectExpr(
        "vertex",
        "is_own",
        "hops_from + if(is_own, 0, length_from) AS hops_from",
        "hops_to + if(is_own, 0, length_to) AS hops_to",
    )
    news = offers.filter(f"is_own OR greatest(hops_from, hops_to) > {horizon}")
    return news.groupBy("vertex").agg(*map(expr, _SHORTEST))


def _filter_arcs_to_unvisited(arcs: Saved, accounts: Saved, known: Saved) -> DataFrame:
    """The arcs that lead to one of ``accounts`` without a distance. Most others are dropped before any shuffle."""
    joins = Joins.over(arcs, "dst")
    done = known.rows.filter("hops_from IS NOT NULL AND hops_to IS NOT NULL")
    pending = accounts.rows.join(
        joins.sized(done, known.n_rows), "vertex", "left_anti"
    ).selectExpr("vertex AS dst")
    ends = joins.attach(
        joins.sift(arcs.rows, pending, accounts.n_rows),
        known.rows,
        "dst",
        at_most=known.n_rows,
    )
    lengths = (
        f"if(dst_hops_{way} IS NULL, length_{way}, NULL) AS length_{way}"
        for way in ("from", "to")
    )
    return ends.selectExpr("src", "dst", *lengths).filter(_HAS_LENGTH)


def _with_shortcuts(arcs: Saved) -> DataFrame:
    """Add an arc for every two in a row, which doubles how far one step reaches."""
    first = arcs.rows.toDF("src", "via", "from_1", "to_1")
    second = arcs.rows.toDF("via", "dst", "from_2", "to_2")
    joined = join_in_tiles(
        first, second, ["via"], Joins.over(arcs), arcs.n_rows, spread_by=["src"]
    )
    both = arcs.rows.union(
        joined.filter("src <> dst").selectExpr(
            "src", "dst", "from_1 + from_2", "to_1 + to_2"
        )
    )
    shortest = expr("min(length_from) AS length_from"), expr(
        "min(length_to) AS length_to"
    )
    return both.filter(_HAS_LENGTH).groupBy("src", "dst").agg(*shortest)


def _search(arcs: Saved, accounts: Saved, source: int | None) -> DataFrame:
    at_source = when(col("vertex") == source, 0)
    distances = accounts.rows.select(
        "vertex", at_source.alias("hops_from"), at_source.alias("hops_to")
    )
    found, horizon, stride = [distances], 0, 1
    shortcut_budget = max(arcs.n_rows, _MIN_SHORTCUT_BUDGET)
    while True:
        with Relay(arcs, accounts) as relay:
            for _ in range(_STEPS_PER_SAVE):
                distances, horizon = (
                    _expand_frontier(relay, distances, horizon),
                    horizon + stride,
                )
            known = relay.save(
                distances, farthest=expr("max(greatest(hops_from, hops_to))")
            )
        found.append(known.rows)
        if known.measures["farthest"] != horizon:
            return (
                reduce(DataFrame.union, found)
                .groupBy("vertex")
                .agg(*map(expr, _SHORTEST))
            )

        arcs = save(_filter_arcs_to_unvisited(arcs, accounts, known))
        if (
            horizon > _STEPS_PER_SAVE
            and two_hop_count(arcs.rows).first().n_paths <= shortcut_budget
        ):
            arcs = replace_saved(arcs, _with_shortcuts(arcs))
            stride = 2 * stride
        reached = Joins.over(arcs).sized(known.rows, known.n_rows)
        accounts = save(vertices(arcs.rows).join(reached, "vertex", "left"))
        distances = accounts.rows


class BidirectionalSearch:
    """A saved graph that is searched breadth first along and against its edges at once.

    Every few steps the arcs into reached accounts are dropped, and a sparse remainder gets shortcuts, so a
    long chain does not cost one job per link.
    """

    def __init__(self, edges: DataFrame):
        lengths = (
            "if(along, 1, NULL) AS length_from",
            "if(against, 1, NULL) AS length_to",
        )
        self._arcs = save(two_way_arcs(edges).selectExpr("src", "dst", *lengths))
        counts = expr("count(length_to) AS n_followers"), expr(
            "count(length_from) AS n_followees"
        )
        self._accounts = save(
            self._arcs.rows.groupBy(col("src").alias("vertex")).agg(*counts)
        )

    def arcs(self) -> DataFrame:
        """The ``two_way_arcs`` of the graph."""
        return self._arcs.rows.selectExpr(
            "src", "dst", "length_from <=> 1 AS along", "length_to <=> 1 AS against"
        )

    def top_account(self, measure: str) -> int | None:
        """The account that leads in a SQL expression of ``n_followers`` and ``n_followees``, ties by smaller id."""
        top = self._accounts.rows.orderBy(expr(measure).desc(), "vertex").first()
        return top.vertex if top else None

    def distances(self, source: int | None) -> DataFrame:
        """``(vertex, hops_from, hops_to)``: the fewest edges from ``source`` and to it; null without a path."""
        return _search(self._arcs, self._accounts, source)


def spread_distances(edges: DataFrame) -> DataFrame:
    """``(vertex, hops_to_hub, hops_from_hub)``, where the hub is the most followed account."""
    search = BidirectionalSearch(edges)
    distances = search.distances(search.top_account("n_followers"))
    return distances.selectExpr(
        "vertex", "hops_to AS hops_to_hub", "hops_from AS hops_from_hub"
    )
