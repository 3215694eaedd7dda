"""Incrementally update an edge table by merging batches of follow events."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from followgraph.jobs.tables import open_edge_state_table, get_active_edges
from followgraph.operators.events import (
    event_decisions,
    is_incomplete,
    latest_decisions,
    stored_decisions,
)
from followgraph.sources.parts import Parts, fingerprint
from followgraph.sources.tables import EVENT_SCHEMA, read_parquet


class MergedEdgeTable:
    """A merge-on-read edge table in ``base_dir`` that tracks the latest event per edge, including tombstones.

    Each batch writes only its own changes, which are resolved to the latest state per edge on read or
    compaction. Batches can therefore overlap or arrive out of order without affecting the result.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._decisions = open_edge_state_table(spark, f"{base_dir}/Edges")
        self._quarantine = Parts(spark, f"{base_dir}/Quarantine")

    def create(self, edges: DataFrame) -> None:
        """Write the initial edge snapshot as version 0, unless the table already exists."""
        self._decisions.commit(0, stored_decisions(edges).distinct())

    def merge(self, batch: DataFrame) -> None:
        """Merge a batch of events and quarantine those with null fields. Skip the batch if it was already merged."""
        batch_key = batch.select(fingerprint("event_id")).first()[0]
        if any(self._quarantine.finished(batch_key)):
            return
        self._decisions.commit(
            self._decisions.next_version(), latest_decisions(event_decisions(batch))
        )
        # The quarantine output is written last, so it doubles as the batch's commit marker.
        self._quarantine.add(batch_key, batch.filter(is_incomplete()).write.parquet)

    def n_versions(self) -> int:
        """Return a version counter that increases with every change to the table."""
        return self._decisions.next_version()

    def edges(self) -> DataFrame:
        """Return active edges as ``(src, dst, followed_at)``. Initial edges with no events have a null timestamp."""
        return get_active_edges(self._decisions.read())

    def decisions(self) -> DataFrame:
        """Return the change log, in which the latest record per edge is its current state."""
        return self._decisions.changes()

    def quarantined(self) -> DataFrame:
        """Return the distinct quarantined events."""
        return read_parquet(
            self._spark,
            [part.path for part in self._quarantine.finished()],
            EVENT_SCHEMA,
        ).distinct()


def merge_deliveries(
    edges: DataFrame, batches: Iterable[DataFrame], output_dir: str
) -> DataFrame:
    """Merge event batches into the initial edge snapshot, resuming from any previous run."""
    table = MergedEdgeTable(edges.sparkSession, output_dir)
    table.create(edges)
    for batch in batches:
        table.merge(batch)
    return table.edges()
