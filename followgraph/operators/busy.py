"""Count paths through busy (high-degree) accounts by equivalence class instead of enumerating them.

An account with a million followers and a million followees connects 10^12 pairs. However, accounts that follow
the same busy accounts reach the same targets through them, so the work is done once per equivalence class.
This only helps when there are few classes, which is checked before any paths are generated. Paths through all
other accounts are enumerated, so the choice of busy accounts affects only the cost, not the result.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    log,
    when,
)

from followgraph import settings
from followgraph.functions.hashing import random_sort_key
from followgraph.scaling.copies import number_copies, repartition_copies
from followgraph.scaling.joins import Joins
from followgraph.scaling.running import running_totals_per
from followgraph.scaling.tiles import join_in_tiles
from followgraph.sources.scratch import Saved, save

# Approximate cost of a class path relative to an enumerated path, since it is generated several times and ranked.
_CLASS_PATH_COST = 4


class BusyClasses:
    """Equivalence classes of accounts that follow the same set of ``busy`` accounts, which may be of any size.

    ``busy`` has the columns ``vertex`` and ``out_degree``. Each class is identified by its smallest member id, and
    ``n_paths`` is the number of paths that start at these representatives and pass through a busy account.
    """

    def __init__(self, graph: Saved, joins: Joins, busy: DataFrame, n_busy: int):
        self._graph = graph
        self._joins = joins
        self._n_busy = n_busy
        self._busy = busy.selectExpr("vertex AS y", "out_degree")
        # Fingerprint the set of busy followees with two independent 64-bit hashes to avoid collecting it.
        fingerprints = (
            bit_xor(random_sort_key(seed, "y")).alias(f"name_{seed}") for seed in (1, 2)
        )
        followers = self._through_busy(graph.rows.toDF("x", "y")).groupBy("x")
        self._followers = save(
            followers.agg(*fingerprints, expr("sum(out_degree) AS n_paths"))
        )
        aggregations = (
            expr("min(x) AS class"),
            expr("count(*) AS n_members"),
            expr("max(n_paths) AS n_paths"),
        )
        self._classes = save(
            self._followers.rows.groupBy("name_1", "name_2").agg(*aggregations),
            total=F.sum("n_paths"),
        )
        self.n_paths = self._classes.measures["total"]

    def _through_busy(self, hops: DataFrame, how: str = "inner") -> DataFrame:
        return self._joins.lookup(hops, self._busy, "y", how=how, at_most=self._n_busy)

    def ordinary(self, hops: DataFrame) -> DataFrame:
        """Return the hops whose intermediate account ``y`` is not busy."""
        return self._through_busy(hops, "left_anti")

    @cached_property
    def _members(self) -> Saved:
        joins = Joins.over(self._followers, "name_1", "name_2")
        classes = self._classes.rows.drop("n_paths")
        members = joins.lookup(
            self._followers.rows,
            classes,
            "name_1",
            "name_2",
            at_most=self._classes.n_rows,
        )
        return save(members.select("x", "class"))

    def _with_class(self, df: DataFrame, how: str) -> DataFrame:
        return self._joins.lookup(
            df, self._members.rows, "x", how=how, at_most=self._members.n_rows
        )

    def _reached(self, classes: DataFrame) -> DataFrame:
        """Expand ``classes`` to one row per reachable account ``z``, with the path count ``n_busy``."""
        first_hops = self._through_busy(
            self._graph.rows.toDF("class", "y"), "left_semi"
        )
        starts = self._joins.lookup(
            first_hops, classes, "class", at_most=self._classes.n_rows
        )
        second_hops = self._through_busy(self._graph.rows.toDF("y", "z"), "left_semi")
        n_starts = min(self._graph.n_rows, self._classes.n_rows * self._n_busy)
        paths = join_in_tiles(
            second_hops, starts, ["y"], self._joins, n_starts, spread_by=["z"]
        )
        return paths.groupBy(*classes.columns, "z").agg(expr("count(*) AS n_busy"))

    def with_busy_paths(self, pairs: DataFrame) -> DataFrame:
        """Add ``n_busy``, the number of paths from ``x`` to ``z`` through busy accounts."""
        path_counts = self._joins.sized(
            self._reached(self._classes.rows.select("class")), self.n_paths
        )
        # Fall back to the account id to avoid null-key skew. An account without a class cannot match any class id.
        keyed_pairs = self._with_class(pairs, "left").withColumn(
            "class", coalesce("class", "x")
        )
        return keyed_pairs.join(path_counts, ["class", "z"], "left").selectExpr(
            *pairs.columns, "ifnull(n_busy, 0) AS n_busy"
        )

    def audiences(self) -> DataFrame:
        """Return ``(vertex, n)`` rows that sum to the number of other accounts following a vertex's busy followers."""
        reached = self._reached(self._classes.rows.select("class", "n_members"))
        self_paths = self.with_busy_paths(
            self._members.rows.selectExpr("x", "x AS z")
        ).filter("n_busy > 0")
        return reached.selectExpr("z AS vertex", "n_members AS n").union(
            self_paths.selectExpr("z", "-1L")
        )

    def best(self, quotas: DataFrame) -> DataFrame:
        """Return ``(x, z, n_busy)``: the top ``quota`` accounts per x, ranked only by paths through busy accounts."""
        member_quotas = save(self._with_class(quotas.select("x", "quota"), "inner"))
        targets = self._reached(
            member_quotas.rows.groupBy("class").agg(expr("max(quota) AS quota"))
        )
        spark = quotas.sparkSession
        # At most max_splits classes can exceed this threshold, which bounds the collect below.
        skew_threshold = max(
            settings.group_rows(spark) ** 2, self.n_paths / settings.max_splits(spark)
        )
        skewed_classes = [
            row["class"]
            for row in self._classes.rows.filter(
                col("n_paths") > skew_threshold
            ).collect()
        ]
        ranked = running_totals_per(
            targets, "class", skewed_classes, [desc("n_busy"), "z"], place="1"
        )
        top_targets = save(ranked.filter("place <= quota").drop("quota"))

        replicated = number_copies(
            repartition_copies(member_quotas.rows.withColumnRenamed("quota", "copies"))
        )
        member_ranks = replicated.withColumnRenamed("copy_no", "place")
        matches = join_in_tiles(
            member_ranks,
            top_targets.rows,
            ["class", "place"],
            self._joins,
            top_targets.n_rows,
        )
        return matches.filter("x <> z").select("x", "z", "n_busy")


def choose_cheapest_classes(
    graph: Saved, joins: Joins, degrees: DataFrame
) -> BusyClasses | None:
    """Return the classes for the lowest-cost set of busy accounts, or None if enumerating every path is cheapest.

    Accounts are added in descending order of path count, in levels that differ by a factor of four. A level is
    evaluated only if it could halve the cost.
    """
    n_paths = expr("double(in_degree) * out_degree")
    level = when(
        n_paths > settings.group_rows(degrees.sparkSession) ** 2,
        ceil(log(4.0, n_paths)),
    ).otherwise(0)
    levels = sorted(
        degrees.groupBy(level).agg(count("*"), F.sum(n_paths)).collect(), reverse=True
    )
    best_classes, n_busy = None, 0
    best_cost = n_enumerated = sum(path_count for _, _, path_count in levels)
    for min_level, account_count, path_count in levels:
        n_busy = n_busy + account_count
        n_enumerated = n_enumerated - path_count
        if min_level and 2 * n_enumerated < best_cost:
            classes = BusyClasses(
                graph, joins, degrees.filter(level >= min_level), n_busy
            )
            if (
                2 * (cost := n_enumerated + _CLASS_PATH_COST * classes.n_paths)
                < best_cost
            ):
                best_classes, best_cost = classes, cost
    return best_classes
