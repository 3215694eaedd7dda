"""Ingest raw edge files as they arrive and deduplicate the edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from followgraph.functions.records import EDGE_TOKENS
from followgraph.jobs.tables import open_append_only_edge_table
from followgraph.sources.text import bad_records, good_records
from followgraph.streaming.job import StreamJob
from followgraph.streaming.sums import aggregate_batch, with_running_sums

_EDGE_KEYS = ["src", "dst"]


class EdgeIngest(StreamJob):
    """Appends new edges to ``Edges`` and malformed tokens to ``Quarantine``, each exactly once.

    The state store counts each edge's occurrences, so batch cost is independent of table size. An edge is new if
    all its occurrences are in the current batch. ``dropDuplicates`` would shuffle all its duplicates to one task.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._edges = open_append_only_edge_table(spark, f"{folder}/Edges")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        edges = good_records(stream, EDGE_TOKENS).selectExpr("*", "1 AS copies")
        edge_counts = with_running_sums(edges, _EDGE_KEYS, all_copies="copies")
        return {
            "Edges": edge_counts.writeStream.outputMode("update").foreachBatch(
                self._append
            ),
            "Quarantine": self.append_to(
                "Quarantine", bad_records(stream, EDGE_TOKENS)
            ),
        }

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        new_edges = (
            aggregate_batch(batch, _EDGE_KEYS)
            .filter("copies = all_copies")
            .select(*_EDGE_KEYS)
        )
        if not self._edges.commit(batch_id, new_edges):
            self.drain(batch)

    def result(self) -> DataFrame:
        """Return ``(src, dst)`` for each distinct edge, including self-loops."""
        return self._edges.read()

    def quarantined(self) -> DataFrame:
        """Return ``(file_name, record)`` for each malformed token."""
        return self.spark.read.schema("file_name string, record string").parquet(
            f"{self.folder}/Quarantine"
        )
