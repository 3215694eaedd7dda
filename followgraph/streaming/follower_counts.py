"""Incremental follower counts from follow and unfollow events that may arrive in any order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamWriter

from followgraph import settings
from followgraph.jobs.tables import open_edge_state_table
from followgraph.operators.edges import drop_self_loops
from followgraph.operators.events import (
    edge_transitions,
    event_decisions,
    stored_decisions,
)
from followgraph.scaling.joins import Joins
from followgraph.sources.keyed import AffectedIds
from followgraph.sources.scratch import save, scratch_scope
from followgraph.sources.versioned import VersionedTable, latest_per_key
from followgraph.streaming.job import StreamJob

_COUNT_SCHEMA = "vertex bigint, n_followers bigint, net_change bigint, version bigint"
_INITIAL_COUNT_EXPRS = ("count(*) AS n_followers", "0L AS net_change", "0L AS version")

_latest_per_vertex = latest_per_key("vertex")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges, repartitioning to bound the edges per task regardless of file size."""
    pairs = drop_self_loops(edges)
    return pairs.repartition(
        settings.n_tasks_for(edges.sparkSession, edges.count()), "src", "dst"
    ).distinct()


class FollowerCounts(StreamJob):
    """Upserts the accounts affected by each batch into ``Counts``, which is initialized from ``stored_edges``.

    ``Decisions`` stores the event that determines each edge's state, so late events are always accepted and
    redelivery is idempotent. Both tables are bucketed by id, so a batch reads only its accounts' buckets and shuffles
    only the affected rows. Counts are updated by the batch's delta, so a hub's followers are never recounted.
    """

    def __init__(self, spark: SparkSession, folder: str, stored_edges: DataFrame):
        super().__init__(spark, folder)
        self._stored_edges = stored_edges
        self._decisions = open_edge_state_table(
            spark, f"{folder}/Decisions", keyed_by="src"
        )
        self._counts = VersionedTable(
            spark,
            f"{folder}/Counts",
            _COUNT_SCHEMA,
            _latest_per_vertex,
            keyed_by="vertex",
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        if not self._decisions.next_version():
            self._decisions.commit(
                0, stored_decisions(_distinct_edges(self._stored_edges))
            )
        edges_by_vertex = self._decisions.changes().groupBy(col("dst").alias("vertex"))
        self._counts.commit(0, edges_by_vertex.agg(*map(expr, _INITIAL_COUNT_EXPRS)))
        return {"Counts": event_decisions(stream).writeStream.foreachBatch(self._apply)}

    @scratch_scope()
    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        saved_batch = save(batch)
        joins = Joins.over(saved_batch)
        pairs = saved_batch.rows.select("src", "dst")
        accounts = saved_batch.rows.selectExpr("dst AS vertex")
        edge_states = self._decisions.changes(
            before=version, touched=AffectedIds(pairs.select("src"))
        )
        counts = self._counts.changes(before=version, touched=AffectedIds(accounts))

        previous_states = joins.narrow(edge_states, pairs, saved_batch.n_rows)
        transitions = edge_transitions(previous_states, saved_batch.rows).filter(
            "is_touched"
        )
        deltas = transitions.selectExpr(
            "dst AS vertex", "int(exists) - int(existed) AS change"
        )
        previous_counts = _latest_per_vertex(
            joins.narrow(counts, accounts, saved_batch.n_rows)
        )
        updated_counts = (
            previous_counts.unionByName(deltas, allowMissingColumns=True)
            .groupBy("vertex")
            .agg(
                expr("coalesce(max(n_followers), 0) + sum(change) AS n_followers"),
                expr("coalesce(max(net_change), 0) + sum(change) AS net_change"),
                expr(f"{version}L AS version"),
            )
        )
        self._counts.commit(version, updated_counts.filter("net_change IS NOT NULL"))
        self._decisions.commit(version, saved_batch.rows)

    def result(self) -> DataFrame:
        """Return ``(vertex, n_followers, net_change)`` for each account targeted by a valid event."""
        return self._counts.read().filter("version > 0").drop("version")
