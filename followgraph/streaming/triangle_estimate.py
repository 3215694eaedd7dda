"""A running estimate of the triangle count over an unbounded edge stream, using a fixed-capacity sample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from followgraph.functions.hashing import random_sort_key
from followgraph.operators.edges import drop_self_loops
from followgraph.operators.ties import Ties
from followgraph.sources.scratch import save, scratch_scope
from followgraph.sources.versioned import VersionedTable
from followgraph.streaming.job import StreamJob

_ESTIMATE_SCHEMA = """batch_no bigint, n_colors bigint, n_sampled_edges bigint, est_edges double, est_triangles double,
    n_sampled_triangles bigint, standard_error double"""


def _triangle_sums(sample: DataFrame) -> tuple[int, int, int]:
    """Count triangles, ordered triangle pairs sharing all three vertices, and ordered pairs sharing exactly two."""
    n_cycles_expr = "int(least(xy, yz, zx) > 0) + int(least(xz, zy, yx) > 0) AS n"
    triad_edges = (
        Ties(sample)
        .triads()
        .selectExpr("stack(3, y, x, y, z, x, z) AS (low, high)", n_cycles_expr)
    )
    counts_per_edge = triad_edges.groupBy("low", "high").agg(
        expr("sum(n) AS n"), expr("sum(n * n) AS n_alike")
    )
    sums = counts_per_edge.selectExpr(
        "sum(n) DIV 3", "sum(n_alike) DIV 3", "sum(n * n - n_alike)"
    ).first()
    return tuple(total or 0 for total in sums)


def _standard_error(n_coincident: int, n_adjacent: int, n_colors: int) -> float:
    """Estimate the standard error, accounting for covariance between triangles that share vertices.

    A sample with no triangles is treated as having one, so that it does not imply zero error.
    """
    return (
        max(n_coincident, 1) * n_colors**2 * (n_colors**2 - 1)
        + n_adjacent * n_colors**3 * (n_colors - 1)
    ) ** 0.5


def _colors_needed(
    candidates: DataFrame, n_colors: int, capacity: int
) -> tuple[int, int]:
    """Double ``n_colors`` until the sample fits in ``capacity``. Return the color count and the sampled edge count."""
    # Safe to collect: there is only one row per power of two.
    edge_counts = dict(candidates.groupBy("max_colors").count().collect())
    while (
        n_edges := sum(
            count for max_colors, count in edge_counts.items() if max_colors >= n_colors
        )
    ) > capacity:
        n_colors *= 2
    return n_colors, n_edges


class TriangleEstimate(StreamJob):
    """Keeps at most ``capacity`` edges in ``Sample`` and appends an estimate to ``Estimates`` after each batch.

    Vertices are colored by hash, and an edge is sampled if its endpoints share a color. With c colors, edges are
    sampled with probability 1/c and triangles with probability 1/c^2 (Pagh and Tsourakakis, "Colorful triangle
    counting", 2012). When the sample exceeds capacity, every color splits in two. The sample depends only on the set
    of edges seen, not on duplicates, ordering or batch boundaries. The count is exact while all edges fit. After that,
    ``standard_error`` gives the uncertainty of the estimate; increase ``capacity`` to reduce it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, capacity: int = 250_000, seed: int = 0
    ):
        super().__init__(spark, folder)
        self._capacity = capacity
        self._seed = seed
        self._sample = VersionedTable(
            spark, f"{folder}/Sample", "src bigint, dst bigint, max_colors bigint"
        )
        self._estimates = VersionedTable(spark, f"{folder}/Estimates", _ESTIMATE_SCHEMA)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        # Colors are the low bits of a hash, so the lowest differing bit gives the largest color count
        # at which both endpoints still share a color.
        diff_bits = (
            random_sort_key(self._seed, "src")
            .bitwiseXOR(random_sort_key(self._seed, "dst"))
            .bitwiseOR(1 << 62)
        )
        colored_edges = drop_self_loops(stream).withColumn(
            "max_colors", diff_bits.bitwiseAND(-diff_bits)
        )
        return {"Estimates": colored_edges.writeStream.foreachBatch(self._update)}

    @scratch_scope()
    def _update(self, batch: DataFrame, batch_id: int) -> None:
        n_colors = (
            self._estimates.read(before=batch_id)
            .selectExpr("coalesce(max(n_colors), 1)")
            .first()[0]
        )
        candidates = save(
            batch.filter(f"max_colors >= {n_colors}")
            .union(self._sample.read(before=batch_id))
            .distinct()
        )
        n_colors, n_edges = _colors_needed(candidates.rows, n_colors, self._capacity)
        sample = candidates.rows.filter(f"max_colors >= {n_colors}")
        self._sample.replace(batch_id, sample)
        n_triangles, n_coincident, n_adjacent = _triangle_sums(sample)
        estimate = batch.sparkSession.range(1, numPartitions=1).selectExpr(
            f"{batch_id}L AS batch_no",
            f"{n_colors}L AS n_colors",
            f"{n_edges}L AS n_sampled_edges",
            f"{n_edges * n_colors}D AS est_edges",
            f"{n_triangles * n_colors**2}D AS est_triangles",
            f"{n_triangles}L AS n_sampled_triangles",
            f"{_standard_error(n_coincident, n_adjacent, n_colors)}D AS standard_error",
        )
        self._estimates.commit(batch_id, estimate)

    def result(self) -> DataFrame:
        """Return one estimate per batch, over all distinct edges seen so far. The highest ``batch_no`` is current."""
        return self._estimates.read()
