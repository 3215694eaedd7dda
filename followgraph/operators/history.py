"""Follow validity intervals (SCD Type 2), built from the stored edges and the subsequent event log."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr, isnull, lag, lead

from followgraph.operators.events import event_decisions, stored_decisions

HISTORY_SCHEMA = (
    "src bigint, dst bigint, period_no int, valid_from timestamp, valid_to timestamp"
)


def _filter_state_changes(
    decisions: DataFrame, partition_cols: list[str], initial_state: bool | None
) -> DataFrame:
    """Keep the decisions that change ``is_present``, within each pair and value of ``partition_cols``."""
    window = Window.partitionBy("src", "dst", *partition_cols).orderBy("event_time")
    previous_state = lag("is_present", 1, initial_state).over(window)
    return (
        decisions.withColumn("before", previous_state)
        .filter("NOT is_present <=> before")
        .drop("before")
    )


def follow_history(edges: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per continuous interval ``[valid_from, valid_to)`` in which an edge existed.

    ``valid_from`` is null for a stored edge's first interval, and ``valid_to`` is null for an ongoing one. Among
    events with the same timestamp, the largest ``event_id`` takes precedence.
    """
    by_timestamp = (
        stored_decisions(edges)
        .unionByName(event_decisions(events))
        .groupBy("src", "dst", "event_time")
    )
    states = by_timestamp.agg(
        expr("max(struct(event_id, is_present)).is_present AS is_present")
    )
    # Drop unchanged states within each minute first, so that a hot pair's events do not all land in one task.
    compacted = _filter_state_changes(
        states.withColumn("minute", expr("unix_seconds(event_time) DIV 60")),
        ["minute"],
        None,
    )
    window = Window.partitionBy("src", "dst").orderBy("event_time")
    period_no = count_if("is_present").over(window).cast("int")
    valid_to = lead("event_time").over(window)
    periods = _filter_state_changes(compacted, [], False).withColumns(
        {"period_no": period_no, "valid_to": valid_to}
    )
    return periods.filter("is_present").selectExpr(
        "src", "dst", "period_no", "event_time AS valid_from", "valid_to"
    )


def edges_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return ``(src, dst)`` for the edges in a ``follow_history`` that existed at ``timestamp``."""
    has_started = isnull("valid_from") | (col("valid_from") <= timestamp)
    return history.filter(
        has_started & (isnull("valid_to") | (col("valid_to") > timestamp))
    ).select("src", "dst")
