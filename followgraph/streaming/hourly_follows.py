"""Hourly counts of incoming follows per account, for detecting spikes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, timestamp_micros
from pyspark.sql.streaming import DataStreamWriter

from followgraph.functions.times import to_micros, period_index
from followgraph.operators.events import LATE_AFTER, follows, is_late
from followgraph.sources.scratch import Saved, scratch_scope
from followgraph.sources.tables import EVENT_SCHEMA
from followgraph.sources.versioned import VersionedTable
from followgraph.streaming.job import StreamJob
from followgraph.streaming.recent import RecentFollows

_HOUR = timedelta(hours=1)
_COUNT_SCHEMA = "dst bigint, hour_start timestamp, n_follows bigint"


def _sum_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("dst", "hour_start").agg(expr("sum(n_follows) AS n_follows"))


def _new_counts(recent_follows: Saved) -> DataFrame:
    hour_start = timestamp_micros(period_index("time", _HOUR) * to_micros(_HOUR)).alias(
        "hour_start"
    )
    return _sum_hourly_counts(
        recent_follows.rows.filter("is_new").select(
            "dst", hour_start, lit(1).alias("n_follows")
        )
    )


class HourlyFollows(StreamJob):
    """Adds each batch's new follows to the hourly ``Counts``, and appends late follows to ``Late``.

    Lateness depends only on a row's ``event_time`` and ``received_at``, so batches may arrive in any order.
    Every valid follow is either counted or marked late, unless ``max_disorder`` is set to bound the state size
    and the follow arrives further out of order than it allows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after: timedelta = LATE_AFTER,
        max_disorder: timedelta | None = None,
    ):
        super().__init__(spark, folder)
        self._late_after = late_after
        self._recent = RecentFollows(spark, folder, late_after, max_disorder)
        self._counts = VersionedTable(
            spark, f"{folder}/Counts", _COUNT_SCHEMA, _sum_hourly_counts
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        valid_follows = follows(stream)
        late_condition = is_late(self._late_after)
        return {
            "Counts": valid_follows.filter(~late_condition).writeStream.foreachBatch(
                self._count
            ),
            "Late": self.append_to("Late", valid_follows.filter(late_condition)),
        }

    @scratch_scope()
    def _count(self, batch: DataFrame, batch_id: int) -> None:
        def commit_counts(recent_follows: Saved) -> None:
            self._counts.commit(batch_id, _new_counts(recent_follows))

        self._recent.take_in(batch, batch_id, timedelta(0), commit_counts)

    def result(self) -> DataFrame:
        """Return ``(dst, hour_start, n_follows)`` per UTC hour of ``event_time``, including incomplete hours."""
        return self._counts.read()

    def late_follows(self) -> DataFrame:
        """Return the distinct follows that arrived too late to be counted."""
        return (
            self.spark.read.schema(EVENT_SCHEMA)
            .parquet(f"{self.folder}/Late")
            .distinct()
        )

    def overdue_follows(self) -> DataFrame:
        """Return the distinct follows that were logged on time but reached this job too far out of order."""
        return self._recent.overdue()
