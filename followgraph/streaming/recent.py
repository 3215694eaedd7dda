"""State table of recent follows, used to deduplicate redelivered events regardless of batch order.

Watermark-based deduplication would also do this, but it silently drops events that a backlog delivers out of order.
"""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, sequence

from followgraph.functions.times import to_micros, period_index
from followgraph.scaling.joins import Joins
from followgraph.sources.scratch import Saved, save
from followgraph.sources.tables import EVENT_SCHEMA
from followgraph.sources.versioned import VersionedTable

_MIN_TIMESTAMP = -(2**62)
_MIN_SLOT_DURATION = timedelta(hours=1)
_FOLLOW_COLUMNS = "event_id", "src", "dst", "unix_micros(event_time) AS time"
_FOLLOW_SCHEMA = "event_id bigint, src bigint, dst bigint, time bigint"

log = logging.getLogger(__name__)


def _filter_to_adjacent_slots(
    history: DataFrame, saved_batch: Saved, window: timedelta
) -> DataFrame:
    """Return the stored follows in or adjacent to the batch's time slots.

    Filtering by slot prevents a single outlier timestamp from pulling in the entire range in between.
    """
    slot_duration = max(window, _MIN_SLOT_DURATION)
    event_slot = period_index("unix_micros(event_time)", slot_duration)
    slots = saved_batch.rows.select(
        explode(sequence(event_slot - 1, event_slot + 1)).alias("slot")
    ).distinct()
    start = saved_batch.measures["start"] or 0
    stop = saved_batch.measures["stop"] or 0
    in_range = history.filter(col("time").between(start, stop)).withColumn(
        "slot", period_index("time", slot_duration)
    )
    n_slots = min(
        3 * saved_batch.n_rows, (stop - start) // to_micros(slot_duration) + 4
    )
    return (
        Joins.over(saved_batch).narrow(in_range, slots, n_slots).select(history.columns)
    )


class RecentFollows:
    """Stores follows in ``Follows`` for later batches. By default all are retained, so any arrival order is supported.

    With ``max_disorder``, a follow is evicted once all rows of two consecutive batches were received that much later,
    so a single bad timestamp cannot trigger eviction. Follows that arrive behind this horizon are appended to
    ``Overdue`` and a warning is logged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after: timedelta,
        max_disorder: timedelta | None,
    ):
        self._late_after = to_micros(late_after)
        self._max_disorder = max_disorder
        self._follows = VersionedTable(
            spark, f"{folder}/Follows", _FOLLOW_SCHEMA, sorted_by="time"
        )
        self._overdue = VersionedTable(spark, f"{folder}/Overdue", EVENT_SCHEMA)
        self._horizon = VersionedTable(
            spark, f"{folder}/Horizon", "horizon bigint, clock bigint"
        )

    def take_in(
        self,
        batch: DataFrame,
        batch_id: int,
        window: timedelta,
        publish: Callable[[Saved], None],
    ) -> None:
        """Deduplicate a batch of on-time follows, pass it to ``publish`` and update the state tables.

        ``publish`` also receives the stored follows within ``window`` of any follow in the batch. The columns are
        ``event_id``, ``src``, ``dst``, ``time`` (event time in microseconds) and ``is_new``.
        """
        horizon, prev_min_received = self._horizon.read(before=batch_id).fillna(
            _MIN_TIMESTAMP
        ).first() or (_MIN_TIMESTAMP, _MIN_TIMESTAMP)
        within_horizon = f"unix_micros(received_at) >= {horizon}L"
        saved_batch = save(
            batch,
            start=expr(f"min(unix_micros(event_time)) - {to_micros(window)}"),
            stop=expr(f"max(unix_micros(event_time)) + {to_micros(window)}"),
            clock=expr(f"ifnull(min(unix_micros(received_at)), {_MIN_TIMESTAMP}L)"),
            n_overdue=expr(f"count_if(NOT {within_horizon})"),
        )
        history = _filter_to_adjacent_slots(
            self._follows.read(before=batch_id), saved_batch, window
        )
        incoming = saved_batch.rows.filter(within_horizon).selectExpr(
            *_FOLLOW_COLUMNS, "true AS is_new"
        )
        combined = incoming.union(history.selectExpr("*", "false"))
        recent_follows = save(
            combined.groupBy(*history.columns).agg(expr("bool_and(is_new) AS is_new"))
        )
        publish(recent_follows)

        if saved_batch.measures["n_overdue"]:
            log.warning(
                "%d follows came too far out of order and are in Overdue.",
                saved_batch.measures["n_overdue"],
            )
        self._overdue.commit(batch_id, saved_batch.rows.filter(f"NOT {within_horizon}"))
        min_received = saved_batch.measures["clock"]
        if self._max_disorder is not None:
            horizon = max(
                horizon,
                min(min_received, prev_min_received) - to_micros(self._max_disorder),
            )
        self._horizon.replace(
            batch_id,
            batch.sparkSession.sql(
                f"SELECT {horizon}L AS horizon, {min_received}L AS clock"
            ),
        )
        retention_filter = f"time >= {horizon - self._late_after - to_micros(window)}L"
        self._follows.commit(
            batch_id,
            recent_follows.rows.filter("is_new").drop("is_new"),
            keep=retention_filter,
        )

    def overdue(self) -> DataFrame:
        """Return the distinct follows that arrived too far out of order to be processed."""
        return self._overdue.read().distinct()
