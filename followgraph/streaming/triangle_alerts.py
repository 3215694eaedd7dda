"""Emit one alert per triangle as soon as incoming follows complete it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from followgraph.jobs.tables import open_append_only_edge_table
from followgraph.operators.changes import get_adjacent_edges, find_triangles_with_edges
from followgraph.operators.edges import simple_edges
from followgraph.operators.events import follows
from followgraph.scaling.joins import with_has_edge
from followgraph.sources.keyed import AffectedIds
from followgraph.sources.scratch import Saved, save, scratch_scope
from followgraph.sources.versioned import VersionedTable
from followgraph.streaming.job import StreamJob


class TriangleAlerts(StreamJob):
    """Appends the triangles completed by each batch's new edges to ``Alerts``, starting from ``stored_edges``.

    Each triangle is reported exactly once, by the batch that adds its last edge.
    The stream should be ordered by ``received_at``, or ``seen_at`` may be inaccurate. Unfollows are ignored.
    A batch processes only the stored edges adjacent to its own. Edges are stored twice, bucketed by ``src`` and by
    ``dst``, so it reads only its accounts' buckets. If those are at least half of all buckets, it scans one copy instead.
    """

    def __init__(self, spark: SparkSession, folder: str, stored_edges: DataFrame):
        super().__init__(spark, folder)
        self._stored_edges = stored_edges
        self._edges = open_append_only_edge_table(
            spark, f"{folder}/Edges", keyed_by="src"
        )
        self._edges_by_dst = open_append_only_edge_table(
            spark, f"{folder}/EdgesByDst", keyed_by="dst"
        )
        self._alerts = VersionedTable(
            spark, f"{folder}/Alerts", "x bigint, y bigint, z bigint, seen_at timestamp"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        self._edges.commit(0, simple_edges(self._stored_edges))
        self._edges_by_dst.commit(
            0, self._edges.read(), n_buckets=self._edges.n_buckets()
        )
        return {
            "Alerts": follows(stream)
            .select("src", "dst", "received_at")
            .writeStream.foreachBatch(self._alert)
        }

    def _edges_around(self, batch_edges: Saved, before: int) -> DataFrame:
        """Return the distinct stored edges that could be in a triangle containing one of ``batch_edges``."""
        accounts = AffectedIds(batch_edges.rows.selectExpr("explode(array(src, dst))"))
        if (
            accounts.ids is None
            and accounts.share(self._edges.n_buckets(before)) >= 1 / 2
        ):
            return get_adjacent_edges(batch_edges, self._edges.read(before))
        out_edges, in_edges = (
            table.changes(before, touched=accounts)
            for table in (self._edges, self._edges_by_dst)
        )
        return get_adjacent_edges(batch_edges, out_edges.union(in_edges)).distinct()

    @scratch_scope()
    def _alert(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        batch_edges = save(
            batch.groupBy("src", "dst").agg(expr("min(received_at) AS mark"))
        )
        adjacent = save(self._edges_around(batch_edges, version))
        new_edges = save(
            with_has_edge(batch_edges, adjacent.rows, adjacent.n_rows)
            .filter("NOT has_edge")
            .drop("has_edge")
        )
        for table in self._edges, self._edges_by_dst:
            table.commit(version, new_edges.rows.select("src", "dst"))
        subgraph = adjacent.rows.union(new_edges.rows.select("src", "dst"))
        new_triangles = find_triangles_with_edges(
            new_edges, subgraph, n_edges=adjacent.n_rows + new_edges.n_rows
        )
        self._alerts.commit(
            batch_id, new_triangles.selectExpr("x", "y", "z", "max_mark AS seen_at")
        )

    def result(self) -> DataFrame:
        """Return ``(x, y, z, seen_at)``, smallest id first. ``seen_at`` is when the last edge was received."""
        return self._alerts.read()
