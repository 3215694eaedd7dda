"""The degree-ordered graph representation used by all triangle operators.

Accounts are ranked by degree, and each triangle is searched for only from its lowest-ranked vertex, among
that vertex's higher-ranked neighbors. With m edges, an account has at most sqrt(2m) higher-ranked neighbors,
and a hub has almost none, so its millions of followers are never paired up. This adapts the ordering from
Suri and Vassilvitskii, "Counting Triangles and the Curse of the Last Reducer" (2011), to directed cycles.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from followgraph import settings
from followgraph.functions.cycles import corners
from followgraph.operators.edges import as_edges, linked_pairs, drop_self_loops
from followgraph.scaling.joins import Joins, Strategy, row_bytes
from followgraph.scaling.sieves import BloomFilter
from followgraph.scaling.tiles import join_in_tiles
from followgraph.sources.scratch import save

LOW_DEGREE_THRESHOLD = 16

# A tie's join fan-out is at most the degree of its low vertex, so these bound the paths overall and per account.
_WORKLOAD_METRICS = {
    "max_wedges": "ifnull(sum(double(low_rank)), 0)",
    "max_fan": "ifnull(max(low_rank), 0)",
}

# Maximum wedges per tie at which the scan tasks may also generate the wedges.
_WEDGES_PER_SCANNED_TIE = 64


def outranks(left: str, right: str) -> str:
    """Build a SQL predicate that the account in column ``left`` outranks ``right``. Equal ranks favor the lower id."""
    return f"({left}_rank > {right}_rank OR ({left}_rank = {right}_rank AND {left} < {right}))"


def _rank_high_degree_accounts(edge_counts: DataFrame, light_degree: int) -> DataFrame:
    """Return ``(vertex, rank)`` for accounts with degree above ``light_degree``, given ``(a, b, n_edges)`` rows."""
    endpoints = edge_counts.toDF("a", "b", "n_edges").selectExpr(
        "stack(2, a, b) AS vertex", "n_edges"
    )
    return (
        endpoints.groupBy("vertex")
        .agg(expr("sum(n_edges) AS rank"))
        .filter(f"rank > {light_degree}")
    )


def ranked_ties(
    edges: DataFrame,
    light_degree: int = LOW_DEGREE_THRESHOLD,
    joins: Joins | None = None,
) -> DataFrame:
    """Build the rows of ``Ties``. Pass ``joins`` to reuse an existing ``Joins`` over the edges.

    If the rank table may be too large to broadcast, the linked pairs are materialized first. Ranks and hubs are then
    derived from that table, so the edges are scanned only to count them and to build the pairs.
    """
    joins = joins or Joins(as_edges(edges))
    pairs = linked_pairs(edges).toDF("a", "b", "ab", "ba")
    ranks = _rank_high_degree_accounts(
        drop_self_loops(edges).selectExpr("src", "dst", "1"), light_degree
    )
    max_rows = joins.max_ids // (light_degree + 1)
    if not joins.fits(max_rows * row_bytes(ranks)):
        saved = save(pairs)
        pairs = saved.rows
        joins = Joins.over(saved, "a", "b")
        ranks, max_rows = joins.measured(
            _rank_high_degree_accounts(
                pairs.selectExpr("a", "b", "ab + ba"), light_degree
            ),
            max_rows,
        )
    ranked = joins.attach(pairs, ranks, "a", "b", at_most=max_rows).fillna(
        0, ["a_rank", "b_rank"]
    )
    return ranked.selectExpr("*", f"{outranks('b', 'a')} AS rises").selectExpr(
        "if(rises, a, b) AS low",
        "if(rises, a_rank, b_rank) AS low_rank",
        "if(rises, b, a) AS high",
        "if(rises, b_rank, a_rank) AS high_rank",
        "if(rises, ab, ba) AS up",
        "if(rises, ba, ab) AS down",
    )


class Ties:
    """A materialized table of ties (pairs of linked accounts): ``(low, low_rank, high, high_rank, up, down)``.

    Each pair has one row. ``up`` counts the edges from the lower-ranked account to the higher, and ``down`` the
    reverse edges. A rank is the account's degree excluding self-loops, or 0 if that is at most ``light_degree``.
    Most accounts are low-degree, so the rank table stays small enough to broadcast on graphs whose full degree
    table would not. ``strategy`` applies to self-joins of the ties.
    """

    def __init__(
        self,
        edges: DataFrame,
        strategy: Strategy = "auto",
        light_degree: int = LOW_DEGREE_THRESHOLD,
    ):
        joins = Joins(as_edges(edges))
        saved = save(
            ranked_ties(edges, light_degree, joins),
            **{name: expr(sql) for name, sql in _WORKLOAD_METRICS.items()},
        )
        self._adopt(saved.rows, saved.n_rows, joins.n_rows, strategy, **saved.measures)

    @classmethod
    def from_table(cls, rows: DataFrame, strategy: Strategy = "auto") -> "Ties":
        """Create a ``Ties`` from stored ``ranked_ties`` output.

        A rank is only a loose upper bound on the number of ties with that account as ``low``. The scan that sizes the
        table also counts them exactly for high-degree accounts, so later joins are tiled only when necessary.
        """
        high_degree_key = expr(
            f"if(low_rank > {settings.group_rows(rows.sparkSession)}, low, NULL) AS busy"
        )
        groups = rows.groupBy(high_degree_key).agg(
            expr("count(*) AS n_ties"),
            expr("sum(up + down) AS n_edges"),
            expr(f"{_WORKLOAD_METRICS['max_wedges']} AS max_wedges"),
        )
        n_rows, n_edges, *workload = groups.selectExpr(
            "ifnull(sum(n_ties), 0)",
            "ifnull(sum(n_edges), 0)",
            "ifnull(sum(if(busy IS NULL, max_wedges, pow(n_ties, 2))), 0)",
            "ifnull(max(if(busy IS NULL, 0, n_ties)), 0)",
        ).first()
        ties = cls.__new__(cls)
        ties._adopt(rows, n_rows, n_edges, strategy, *workload)
        return ties

    def _adopt(
        self,
        rows: DataFrame,
        n_rows: int,
        n_edges: int,
        strategy: Strategy,
        max_wedges: float,
        max_fan: int,
    ):
        """Initialize from a ties table. All later steps, including hub detection, read it instead of the edges."""
        self.rows, self.n_rows, self.n_edges = rows, n_rows, n_edges
        self.joins = Joins(rows.select("low", "high"), n_rows)
        self._edge_joins = (
            self.joins
            if strategy == "auto"
            else Joins(rows.select("low", "high"), n_rows, strategy)
        )
        self._is_dense = max_wedges > _WEDGES_PER_SCANNED_TIE * n_rows
        self._has_wide_fan = max_fan > settings.group_rows(rows.sparkSession)

    def edges(self) -> DataFrame:
        """Return ``(src, dst)`` for each distinct edge, excluding self-loops."""
        both_directions = self.rows.selectExpr(
            "stack(2, low, high, up, high, low, down) AS (src, dst, copies)"
        )
        return both_directions.filter("copies > 0").drop("copies")

    def ends(self) -> DataFrame:
        """Return ``(vertex, neighbor, neighbor_rank, n_out, n_in)`` for both endpoints of each tie."""
        return self.rows.selectExpr(
            """stack(2, low, high, high_rank, up, down, high, low, low_rank, down, up)
               AS (vertex, neighbor, neighbor_rank, n_out, n_in)"""
        )

    def _meet_at_y(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join two sets of ties on their low vertex ``y``. The output is quadratic, so tasks are sized by output."""
        joins = self._edge_joins
        can_broadcast = joins.fits(self.n_rows * row_bytes(right))
        if self._is_dense if can_broadcast else self._has_wide_fan:
            return join_in_tiles(
                left, right, ["y"], joins, self.n_rows, spread_by=left.columns
            )
        if not can_broadcast:
            n_partitions = settings.shuffle_partitions(left.sparkSession)
            left = left.repartition(n_partitions, "y")
            right = right.repartition(n_partitions, "y")
        return left.join(joins.sized(right, self.n_rows), "y")

    def wedges(
        self, first_legs: DataFrame | None = None, second_legs: DataFrame | None = None
    ) -> DataFrame:
        """Return the paths x -> y -> z of three distinct accounts in which ``y`` ranks lowest.

        ``first_legs`` and ``second_legs`` are subsets of ``rows`` that restrict the ties used for x -> y and y -> z.
        """
        incoming = (self.rows if first_legs is None else first_legs).filter("down > 0")
        outgoing = (self.rows if second_legs is None else second_legs).filter("up > 0")
        return self._meet_at_y(
            outgoing.selectExpr(
                "low AS y", "high AS z", "high_rank AS z_rank", "up AS yz"
            ),
            incoming.selectExpr(
                "low AS y",
                "low_rank AS y_rank",
                "high AS x",
                "high_rank AS x_rank",
                "down AS xy",
            ),
        ).filter("x <> z")

    def wedges_whose_least_id(self, condition: str) -> DataFrame:
        """Return the wedges whose smallest id satisfies ``condition``, a SQL predicate with a ``{}`` placeholder.

        With few wedges per tie, the predicate is evaluated during a single join. With many, it is pushed down to the
        legs, which requires one join per leg but avoids generating non-matching wedges.
        """
        if not self._is_dense:
            return self.wedges().filter(condition.format("least(x, y, z)"))
        legs = self.rows.filter(condition.format("least(low, high)"))
        first_leg_matches = self.wedges(first_legs=legs).filter("least(x, y) < z")
        return first_leg_matches.unionByName(
            self.wedges(second_legs=legs.filter("high < low")).filter("z < x")
        )

    def close(self, wedges: DataFrame) -> DataFrame:
        """Return the wedges closed by an edge z -> x, with that edge's multiplicity as ``zx``."""
        closing = self.rows.selectExpr(
            "stack(2, low, high, up, high, low, down) AS (z, x, zx)"
        ).filter("zx > 0")
        return self._edge_joins.lookup(
            wedges, closing, "z", "x", at_most=min(self.n_edges, 2 * self.n_rows)
        )

    def cycles(self, bloom_filter: BloomFilter | None = None) -> DataFrame:
        """Return one row per directed triangle: ``x, y, z``, their ranks, and edge multiplicities ``xy, yz, zx``.

        If given, ``bloom_filter`` must contain every edge. It drops most open wedges in the task that generates them.
        """
        wedges = self.wedges()
        return self.close(
            bloom_filter.sift(wedges, ("z", "x")) if bloom_filter else wedges
        )

    def triads(self) -> DataFrame:
        """Return one row per set of three pairwise linked accounts: ``x, y, z`` and all six edge multiplicities."""
        wedges = self._meet_at_y(
            self.rows.selectExpr(
                "low AS y", "high AS x", "high_rank AS x_rank", "up AS yx", "down AS xy"
            ),
            self.rows.selectExpr(
                "low AS y", "high AS z", "high_rank AS z_rank", "up AS yz", "down AS zy"
            ),
        ).filter(outranks("z", "x"))
        closing = self.rows.selectExpr(
            "low AS x", "high AS z", "up AS xz", "down AS zx"
        )
        return self._edge_joins.lookup(
            wedges.drop("x_rank", "z_rank"), closing, "x", "z", at_most=self.n_rows
        )

    def accounts(self, triangles: DataFrame | None = None) -> DataFrame:
        """Count distinct followers, followees, mutuals, two-hop paths and incident ``triangles`` per ``vertex``."""
        rows = self.ends().selectExpr(
            "vertex", "n_in > 0 AS follower", "n_out > 0 AS followee", "false AS corner"
        )
        if triangles is not None:
            rows = rows.union(
                triangles.select(corners()).selectExpr(
                    "vertex", "false", "false", "true"
                )
            )
        counts = rows.groupBy("vertex").agg(
            expr("count_if(follower) AS n_followers"),
            expr("count_if(followee) AS n_followees"),
            expr("count_if(follower AND followee) AS n_mutual"),
            expr("count_if(corner) AS n_triangles"),
        )
        return counts.selectExpr("*", "n_followers * n_followees - n_mutual AS n_paths")
