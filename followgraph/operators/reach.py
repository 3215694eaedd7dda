"""Two-hop reachability: audiences, follow suggestions and missing edges. Duplicate edges and self-loops are ignored."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number

from followgraph.operators.busy import choose_cheapest_classes
from followgraph.operators.edges import degrees, simple_edges
from followgraph.scaling.ends import totals_by_ends
from followgraph.scaling.joins import Joins
from followgraph.sources.scratch import save

_HIGH_DEGREE_THRESHOLD_SQL = "least(percentile_approx(in_degree, 0.95, 100), percentile_approx(out_degree, 0.95, 100))"


class _TwoHopGraph:
    """A materialized graph that counts paths through high-degree accounts and enumerates all other paths."""

    def __init__(self, edges: DataFrame):
        self.graph = save(simple_edges(edges))
        self.accounts = save(degrees(self.graph.rows))
        self.joins = Joins.over(self.graph)
        self.classes = choose_cheapest_classes(
            self.graph, self.joins, self.accounts.rows
        )
        self.first_legs, second_legs = self.graph.rows.toDF(
            "x", "y"
        ), self.graph.rows.toDF("y", "z")
        self.second_legs = (
            self.classes.ordinary(second_legs) if self.classes else second_legs
        )

    def only(self, legs: DataFrame, join_key: str, accounts: DataFrame) -> DataFrame:
        """Filter ``legs`` to rows whose ``join_key`` matches a ``vertex`` in ``accounts``."""
        keys, max_rows = self.joins.measured(
            accounts.select(col("vertex").alias(join_key)), self.accounts.n_rows
        )
        return self.joins.lookup(
            legs, keys, join_key, how="left_semi", at_most=max_rows
        )

    def listed(
        self,
        first_legs: DataFrame,
        second_legs: DataFrame,
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``(x, z, n_listed, n_busy)`` for each pair connected by the legs and not in ``excluded``.

        ``n_busy`` counts the pair's paths through high-degree accounts.
        """
        max_rows = self.graph.n_rows + self.accounts.n_rows
        agg_exprs = expr("count(*) AS n_listed"), expr("bool_and(is_path) AS is_wanted")
        path_counts = totals_by_ends(
            first_legs, second_legs, self.joins, max_rows, *agg_exprs, beside=excluded
        )
        pairs = path_counts.filter("is_wanted").drop("is_wanted")
        return (
            self.classes.with_busy_paths(pairs)
            if self.classes
            else pairs.withColumn("n_busy", lit(0))
        )

    def candidates(
        self, first_legs: DataFrame, second_legs: DataFrame, excluded: DataFrame, k: int
    ) -> DataFrame:
        """Return ``(x, z, n_paths)`` for candidate pairs not in ``excluded``, including the top ``k`` for each x.

        For accounts that x reaches only through high-degree accounts, it is enough to fetch k, plus one for x itself,
        plus the number of excluded accounts.
        """
        pairs = self.listed(first_legs, second_legs, excluded).selectExpr(
            "x", "z", "n_listed + n_busy AS n_paths"
        )
        if not self.classes:
            return pairs
        by_source = (
            first_legs.selectExpr("x", "true AS asks")
            .union(excluded.selectExpr("x", "false"))
            .groupBy("x")
        )
        quotas = by_source.agg(
            expr(f"{k} + 1 + count_if(NOT asks) AS quota"),
            expr("bool_or(asks) AS asks"),
        )
        all_candidates = pairs.union(self.classes.best(quotas.filter("asks")))
        pairs = all_candidates.groupBy("x", "z").agg(expr("max(n_paths) AS n_paths"))
        return pairs.join(
            self.joins.sized(excluded, self.graph.n_rows), ["x", "z"], "left_anti"
        )


def two_hop_audience(edges: DataFrame) -> DataFrame:
    """Return ``(vertex, n_followers, n_audience)``, counting the other accounts that reach each in one or two hops."""
    graph = _TwoHopGraph(edges)
    # Add a self-loop as a second leg so that each direct follower also forms a path.
    second_legs = graph.second_legs.union(
        graph.accounts.rows.selectExpr("vertex AS y", "vertex AS z")
    )
    pairs = graph.listed(graph.first_legs, second_legs).filter("n_busy = 0")
    audience_counts = pairs.selectExpr("z AS vertex", "1L AS n")
    if graph.classes:
        audience_counts = audience_counts.union(graph.classes.audiences())
    return (
        graph.accounts.rows.unionByName(audience_counts, allowMissingColumns=True)
        .groupBy("vertex")
        .agg(
            expr("sum(in_degree) AS n_followers"),
            expr("coalesce(sum(n), 0) AS n_audience"),
        )
    )


def follow_suggestions(edges: DataFrame, k: int = 5) -> DataFrame:
    """Return ``(src, place, dst, n_paths)`` for the top ``k`` accounts that each src does not yet follow.

    Accounts are ranked by how many followees of src follow them.
    """
    graph = _TwoHopGraph(edges)
    pairs = graph.candidates(
        graph.first_legs, graph.second_legs, graph.graph.rows.toDF("x", "z"), k
    )
    # Spark limits each task to k rows per account before the shuffle for this window.
    rank = row_number().over(Window.partitionBy("x").orderBy(desc("n_paths"), "z"))
    top_k = pairs.withColumn("place", rank).filter(f"place <= {k}")
    return top_k.selectExpr("x AS src", "place", "z AS dst", "n_paths")


def _top_pairs(graph: _TwoHopGraph, k: int, min_degree: int) -> DataFrame:
    """Return the top ``k`` pairs with no edge z -> x. Exact for all pairs with at least ``min_degree`` paths."""
    sources = graph.accounts.rows.filter(f"out_degree >= {min_degree}")
    first_legs = graph.only(graph.first_legs, "x", sources)
    second_legs = graph.only(
        graph.second_legs, "z", graph.accounts.rows.filter(f"in_degree >= {min_degree}")
    )
    existing = graph.only(graph.graph.rows.toDF("z", "x"), "x", sources)
    if graph.classes:
        # The top k pairs all start at one of the k accounts whose best pair ranks highest.
        pairs = graph.candidates(first_legs, second_legs, existing, 1)
        max_paths = pairs.groupBy(col("x").alias("vertex")).agg(
            expr("max(n_paths) AS best")
        )
        first_legs = graph.only(
            graph.first_legs,
            "x",
            save(max_paths.orderBy(desc("best"), "vertex").limit(k)).rows,
        )
    sort_cols = [desc("n_paths"), "x", "z"]
    top_k = (
        graph.candidates(first_legs, second_legs, existing, k)
        .orderBy(*sort_cols)
        .limit(k)
    )
    return top_k.withColumn("place", row_number().over(Window.orderBy(*sort_cols)))


def top_missing_closers(edges: DataFrame, k: int = 1000) -> DataFrame:
    """Return ``(place, src, dst, n_new_triangles)`` for the ``k`` missing edges that would each close the most paths.

    A pair's path count is bounded by the degree of either account, so the search starts with high-degree accounts.
    If pruned pairs could still make the top ``k``, it reruns once with a threshold low enough to include them.
    """
    # Reverse the graph so that a missing edge x -> z closes the paths from x to z.
    graph = _TwoHopGraph(edges.selectExpr("dst AS src", "src AS dst"))
    min_degree = (
        graph.accounts.rows.selectExpr(_HIGH_DEGREE_THRESHOLD_SQL).first()[0] or 1
    )
    while True:
        top_k = save(_top_pairs(graph, k, min_degree), weakest=F.min("n_paths"))
        required_degree = top_k.measures["weakest"] if top_k.n_rows == k else 1
        if required_degree >= min_degree:
            return top_k.rows.selectExpr(
                "place", "x AS src", "z AS dst", "n_paths AS n_new_triangles"
            )
        min_degree = required_degree
