"""Incrementally compute weekly path and triangle counts from raw edge files and an event log."""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import bool_or, date_sub, expr, weekday

from followgraph.errors import OutputExistsError
from followgraph.functions.records import EDGE_TOKENS
from followgraph.functions.times import to_micros, utc_date
from followgraph.jobs.merging import MergedEdgeTable
from followgraph.jobs.output import JobOutput, print_metric
from followgraph.operators.changes import changed_triangles, get_adjacent_edges
from followgraph.operators.events import (
    edge_transitions,
    event_decisions,
    is_valid,
    latest_decisions,
)
from followgraph.operators.triangles import triangle_count
from followgraph.sources.parts import Part, Parts, fingerprint
from followgraph.sources.scratch import save, scratch_scope
from followgraph.sources.tables import literal_table, read_parquet

_WEEK_SCHEMA = "week_start date, n_edges bigint, n_paths bigint, n_triangles bigint"
_NET_CHANGE_SQL = "ifnull(sum(if(change = 'gained', 1, -1)), 0)"


def _count_edges_and_paths(edges: DataFrame, *predicates: str) -> list[Row]:
    """Compute ``n_edges`` and ``n_paths`` for each SQL predicate in a single pass over the distinct ``edges``.

    Paths that return to their start vertex are excluded by subtracting mutual follows.
    """
    pair_aggs = []
    endpoint_exprs = []
    vertex_aggs = []
    total_aggs = []
    for i, predicate in enumerate(predicates):
        pair_aggs += [
            f"count_if(src < dst AND {predicate}) AS ab_{i}",
            f"count_if(src > dst AND {predicate}) AS ba_{i}",
        ]
        endpoint_exprs += [
            f"if(is_low, ab_{i}, ba_{i}) AS out_{i}",
            f"if(is_low, ba_{i}, ab_{i}) AS in_{i}",
        ]
        vertex_aggs += [f"sum(out_{i}) AS edges_{i}"]
        vertex_aggs += [
            f"sum(in_{i}) * sum(out_{i}) - sum(in_{i} * out_{i}) AS paths_{i}"
        ]
        total_aggs += [
            f"struct(ifnull(sum(edges_{i}), 0) AS n_edges, ifnull(sum(paths_{i}), 0) AS n_paths)"
        ]
    pairs = edges.groupBy(
        expr("least(src, dst) AS a"), expr("greatest(src, dst) AS b")
    ).agg(*map(expr, pair_aggs))
    endpoints = pairs.selectExpr(
        "*", "stack(2, a, true, b, false) AS (vertex, is_low)"
    ).selectExpr("vertex", *endpoint_exprs)
    return list(
        endpoints.groupBy("vertex")
        .agg(*map(expr, vertex_aggs))
        .selectExpr(*total_aggs)
        .first()
    )


class _GraphCounts(NamedTuple):
    n_edges: int
    n_paths: int
    n_triangles: int


def _compute_counts(table: MergedEdgeTable) -> _GraphCounts:
    return _GraphCounts(
        *_count_edges_and_paths(table.edges(), "true")[0],
        *triangle_count(table.edges()).first(),
    )


def _update_counts(
    counts: _GraphCounts, table: MergedEdgeTable, batch: DataFrame
) -> _GraphCounts:
    """Return the counts after a batch. Only paths through its edges can change, so recount just their neighbourhood."""
    updates = save(latest_decisions(event_decisions(batch)))
    transitions = save(
        edge_transitions(
            get_adjacent_edges(updates, table.decisions()), updates.rows
        ).filter("existed OR exists")
    )
    before, after = _count_edges_and_paths(transitions.rows, "existed", "`exists`")
    return _GraphCounts(
        counts.n_edges + after.n_edges - before.n_edges,
        counts.n_paths + after.n_paths - before.n_paths,
        counts.n_triangles
        + changed_triangles(transitions).selectExpr(_NET_CHANGE_SQL).first()[0],
    )


class _WeeklyCountsStore:
    """Checkpointed weekly counts for the table built from the edge files identified by ``input_key``.

    Each part is keyed by week, batch fingerprint and the table's version count when the counts were saved.
    """

    def __init__(self, spark: SparkSession, output_dir: str, input_key: str):
        self._spark = spark
        self._parts = Parts(spark, f"{output_dir}/Weeks")
        committed_parts = sorted(self._parts.finished())
        if not committed_parts:
            self._parts.add(
                input_key, literal_table(spark, [], _WEEK_SCHEMA).write.parquet
            )
        elif committed_parts[0].key != input_key:
            raise OutputExistsError(f"{output_dir} was built from other edge files.")
        self.done: list[Part] = committed_parts[1:]

    def _current(self, table: MergedEdgeTable) -> _GraphCounts:
        """Return the last saved counts, or recompute them if missing or stale (e.g. after an interrupted run)."""
        if self.done and self.done[-1].key.endswith(f"_{table.n_versions()}"):
            return _GraphCounts(
                *read_parquet(self._spark, [self.done[-1].path], _WEEK_SCHEMA).first()[
                    1:
                ]
            )
        return _compute_counts(table)

    def advance(
        self, table: MergedEdgeTable, batch: DataFrame, week_start: date, batch_key: str
    ) -> None:
        """Merge a week's events and save the updated counts, unless the batch was already processed."""
        if any(
            part.key.split("_")[:2] == [str(week_start), batch_key]
            for part in self.done
        ):
            return
        if (
            self.done
            and date.fromisoformat(self.done[-1].key.split("_")[0]) > week_start
        ):
            raise OutputExistsError(
                f"The week of {week_start} has changed behind a later one."
            )
        with scratch_scope():
            counts = _update_counts(self._current(table), table, batch)
        table.merge(batch)
        counts_df = literal_table(
            self._spark, [(str(week_start), *counts)], _WEEK_SCHEMA
        )
        self.done.append(
            self._parts.add(
                f"{week_start}_{batch_key}_{table.n_versions()}",
                counts_df.write.parquet,
            )
        )
        print_metric(f"TRIANGLES_{week_start}", counts.n_triangles)

    def all_weeks(self) -> DataFrame:
        """Return the latest saved counts for each week, including those from previous runs."""
        latest_path_by_week = {part.key.split("_")[0]: part.path for part in self.done}
        return read_parquet(
            self._spark, list(latest_path_by_week.values()), _WEEK_SCHEMA
        )


def _filter_events_by_week(events: DataFrame, week_start: date | None) -> DataFrame:
    """Filter on a plain ``received_at`` range so predicate pushdown skips the files and pages of other weeks."""
    if week_start is None:
        return events.filter("received_at IS NULL")
    start, end = (
        to_micros(week_start - date(1970, 1, 1) + timedelta(weeks=n_weeks))
        for n_weeks in (0, 1)
    )
    return events.filter(
        f"received_at >= timestamp_micros({start}) AND received_at < timestamp_micros({end})"
    )


def refresh_triangles(
    spark: SparkSession, input_dir: str, events: DataFrame, output_dir: str
) -> DataFrame:
    """Load edge files into the ``Edges`` table, merge each UTC week's events and save the counts after each week.

    Events are batched by week of ``received_at``, and only weeks with a valid event are reported. Each batch costs
    one table scan plus work proportional to the affected subgraph. The final ``Counts`` table contains all weeks,
    including those from previous runs. Malformed tokens are written to ``BadTokens/Quarantine`` and events with null
    fields to ``Quarantine``.

    A rerun accepts either the full event log or only the new events. It resumes from the last completed week and
    picks up any events since added to that week. It raises ``OutputExistsError`` if the edge files differ or an
    earlier week has new events.
    """
    with JobOutput(spark, f"{output_dir}/BadTokens").screen(
        input_dir, EDGE_TOKENS, strict=False
    ) as edges:
        counts_store = _WeeklyCountsStore(spark, output_dir, edges.key)
        table = MergedEdgeTable(spark, output_dir)
        table.create(edges.rows)

    week_col = date_sub(utc_date("received_at"), weekday(utc_date("received_at")))
    batches = (
        events.groupBy(week_col.alias("week"))
        .agg(fingerprint("event_id"), bool_or(is_valid()))
        .orderBy("week")
    )
    for week_start, batch_key, has_valid_event in batches.collect():
        if has_valid_event:
            counts_store.advance(
                table, _filter_events_by_week(events, week_start), week_start, batch_key
            )
        else:
            table.merge(_filter_events_by_week(events, week_start))
    counts_dir = (
        JobOutput(spark, output_dir)
        .stage("Counts")
        .publish(f"after-{len(counts_store.done)}", counts_store.all_weeks)
    )
    return read_parquet(spark, [counts_dir], _WEEK_SCHEMA)
