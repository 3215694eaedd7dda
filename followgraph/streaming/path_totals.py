"""Exact edge and two-hop path counts over a stream of edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from followgraph.operators.edges import as_edges, degree_increments
from followgraph.operators.sizing import GROWTH_EXPRS
from followgraph.sources.versioned import VersionedTable
from followgraph.streaming.job import StreamJob
from followgraph.streaming.sums import aggregate_batch, with_running_sums

_TOTALS = ("n_vertices", "n_edges", "n_paths")


def _sum_totals(df: DataFrame) -> DataFrame:
    return df.selectExpr(*(f"coalesce(sum({name}), 0) AS {name}" for name in _TOTALS))


class PathTotals(StreamJob):
    """Writes the running totals to ``Totals`` after each batch.

    Degrees are kept in the state store. Each batch contains the updated degrees of the affected accounts
    and its own degree increments. Subtracting gives the previous degrees, and hence the number of paths added.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._totals = VersionedTable(
            spark, f"{folder}/Totals", ", ".join(f"{name} bigint" for name in _TOTALS)
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        degrees = with_running_sums(
            degree_increments(as_edges(stream)),
            ["vertex"],
            all_in="n_in",
            all_out="n_out",
        )
        return {
            "Totals": degrees.writeStream.outputMode("update").foreachBatch(
                self._publish
            )
        }

    def _publish(self, batch: DataFrame, batch_id: int) -> None:
        deltas = aggregate_batch(batch, ["vertex"]).selectExpr(*GROWTH_EXPRS)
        totals = _sum_totals(deltas.unionByName(self._totals.read(before=batch_id)))
        if not self._totals.replace(batch_id, totals):
            self.drain(batch)

    def result(self) -> DataFrame:
        """Return a single row of ``(n_vertices, n_edges, n_paths)``. Duplicate edges and self-loops are counted."""
        return _sum_totals(self._totals.read())
