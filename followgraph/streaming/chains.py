"""Streaming detection of two-hop paths: x follows y, and y follows z soon after."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from followgraph.functions.times import to_micros, period_index
from followgraph.operators.events import LATE_AFTER, follows, is_late
from followgraph.scaling.joins import Joins
from followgraph.scaling.tiles import join_in_tiles
from followgraph.sources.scratch import Saved, scratch_scope
from followgraph.sources.versioned import VersionedTable
from followgraph.streaming.job import StreamJob
from followgraph.streaming.recent import RecentFollows

_CHAIN_SCHEMA = (
    "first_event_id bigint, second_event_id bigint, x bigint, y bigint, z bigint"
)


def _new_chains(recent_follows: Saved, within: timedelta) -> DataFrame:
    """Return the chains that contain at least one new follow.

    The join keys only match follows in the same or adjacent time slots, and never match two previously seen follows.
    """
    slotted = recent_follows.rows.withColumn("own_slot", period_index("time", within))
    first_hops = slotted.selectExpr(
        "*", "explode(array(own_slot, own_slot + 1)) AS slot"
    ).selectExpr(
        "event_id AS first_event_id",
        "src AS x",
        "dst AS y",
        "time AS first_time",
        "slot",
        "explode(if(is_new, array(true, false), array(true))) AS second_is_new",
    )
    second_hops = slotted.selectExpr(
        "event_id AS second_event_id",
        "src AS y",
        "dst AS z",
        "time",
        "own_slot AS slot",
        "is_new AS second_is_new",
    )
    join_keys = ["y", "slot", "second_is_new"]
    pairs = join_in_tiles(
        first_hops,
        second_hops,
        join_keys,
        Joins.over(recent_follows),
        recent_follows.n_rows,
        spread_by=["first_event_id"],
    )
    chains = pairs.filter(
        f"x <> z AND time - first_time BETWEEN 0 AND {to_micros(within)}"
    )
    return chains.select("first_event_id", "second_event_id", "x", "y", "z")


class TwoHopChains(StreamJob):
    """Appends each chain to ``Chains`` exactly once, regardless of which of its two follows arrives first.

    A stream-stream join would put all of a hub's follows in one state partition, and would drop chains
    if a producer's clock skew advanced the watermark. Instead, recent follows are stored in a table, and
    each batch reads only the event-time range that it can join with.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within: timedelta = timedelta(hours=1),
        late_after: timedelta = LATE_AFTER,
        max_disorder: timedelta | None = None,
    ):
        super().__init__(spark, folder)
        self._within = within
        self._late_after = late_after
        self._recent = RecentFollows(spark, folder, late_after, max_disorder)
        self._chains = VersionedTable(spark, f"{folder}/Chains", _CHAIN_SCHEMA)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        on_time_follows = follows(stream).filter(~is_late(self._late_after))
        return {"Chains": on_time_follows.writeStream.foreachBatch(self._extend)}

    @scratch_scope()
    def _extend(self, batch: DataFrame, batch_id: int) -> None:
        def commit_chains(recent_follows: Saved) -> None:
            self._chains.commit(batch_id, _new_chains(recent_follows, self._within))

        self._recent.take_in(batch, batch_id, self._within, commit_chains)

    def result(self) -> DataFrame:
        """Return ``(first_event_id, second_event_id, x, y, z)`` for each chain."""
        return self._chains.read()

    def overdue_follows(self) -> DataFrame:
        """Return the distinct follows that reached this job too far out of order to be joined."""
        return self._recent.overdue()
