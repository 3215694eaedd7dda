"""Event validation and conflict resolution, shared by the batch and streaming jobs.

Events are delivered at least once and out of order. For each pair of accounts, the valid event with the
latest ``event_time`` determines whether the edge exists; ties are broken by the larger ``event_id``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from followgraph.functions.times import to_micros
from followgraph.operators.edges import drop_self_loops

LATE_AFTER = timedelta(hours=24)

DECISION_SCHEMA = (
    "src bigint, dst bigint, event_time timestamp, event_id bigint, is_present boolean"
)

# Nulls sort first, so any event takes precedence over a stored edge, whose event_time is null.
DECISION = "struct(event_time, event_id, is_present)"


def is_incomplete() -> Column:
    """Return a predicate matching events with a null in any required column."""
    required_cols = ("event_id", "src", "dst", "kind", "event_time", "received_at")
    return expr(" OR ".join(f"{name} IS NULL" for name in required_cols))


def is_late(late_after: timedelta = LATE_AFTER) -> Column:
    """Return a predicate matching events received more than ``late_after`` after their event time."""
    return expr(
        f"unix_micros(received_at) - unix_micros(event_time) > {to_micros(late_after)}"
    )


def is_valid() -> Column:
    """Return a predicate matching complete follow or unfollow events between different accounts."""
    return ~is_incomplete() & expr("src <> dst AND kind IN ('follow', 'unfollow')")


def valid_events(events: DataFrame) -> DataFrame:
    """Return the valid events, without deduplicating redeliveries."""
    return events.filter(is_valid())


def follows(events: DataFrame) -> DataFrame:
    """Return the valid follow events, without deduplicating redeliveries."""
    return valid_events(events).filter("kind = 'follow'")


def event_decisions(events: DataFrame) -> DataFrame:
    """Convert valid events to decisions: edge state records matching ``DECISION_SCHEMA``."""
    return valid_events(events).selectExpr(
        "src", "dst", "event_time", "event_id", "kind = 'follow' AS is_present"
    )


def stored_decisions(edges: DataFrame) -> DataFrame:
    """Convert stored edges to baseline decisions that any event overrides."""
    return drop_self_loops(edges).selectExpr(
        "src",
        "dst",
        "timestamp(NULL) AS event_time",
        "bigint(NULL) AS event_id",
        "true AS is_present",
    )


def latest_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest decision for each pair.

    Deletes are kept as tombstones so that an older, late-arriving follow cannot restore the edge.
    """
    return (
        decisions.groupBy("src", "dst")
        .agg(expr(f"max({DECISION}) AS latest"))
        .select("src", "dst", "latest.*")
    )


def edge_transitions(previous: DataFrame, updates: DataFrame) -> DataFrame:
    """Return whether each edge ``existed`` in ``previous``, ``is_touched`` by ``updates``, and ``exists`` afterward."""
    combined = previous.selectExpr("*", "true AS is_earlier").unionByName(
        updates.selectExpr("*", "false AS is_earlier")
    )
    return combined.groupBy("src", "dst").agg(
        expr(
            f"coalesce((max({DECISION}) FILTER (WHERE is_earlier)).is_present, false) AS existed"
        ),
        expr("bool_or(NOT is_earlier) AS is_touched"),
        expr(f"max({DECISION}).is_present AS exists"),
    )
