"""Interleave sources so that every prefix of the corpus matches their target weights.

Blocks of documents are ordered by proportionate-fair scheduling. The schedule is computed in parallel segments from
the exact weights: nothing is rounded, and the schedule need not be periodic.
"""

import logging
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, inf, lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    lead,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from followgraph import settings
from followgraph.llm.kernels.fair_schedule import FairSchedule
from followgraph.llm.support.columns import pack_columns, unpack_columns
from followgraph.llm.support.lookups import settle
from followgraph.scaling.copies import number_copies, repartition_copies
from followgraph.scaling.joins import Joins
from followgraph.sources.tables import literal_table

# Limits the size of the sources table, which is collected and broadcast.
MAX_SOURCES = 100_000

_SEGMENT_SLOTS = 1 << 16
_SCHEDULE_COLUMNS = "deadline", "source_no", "block", "release", "slot"
_RESULT_COLUMNS = (
    "target_share",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "in_mixture",
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """A stream of up to ``n_slots`` blocks of ``block_rows`` documents, divided among sources by their ``weights``.

    The key None represents documents with a null source. Each source is read at most ``max_epochs`` times, or as often
    as its weight requires if that is None. The stream ends early rather than deviate from the weights.
    """

    weights: Mapping[str | None, float | Fraction]
    n_slots: int
    block_rows: int = 1
    max_epochs: int | None = 1

    def __post_init__(self):
        if len(self.weights) > MAX_SOURCES:
            raise ValueError(
                f"There are more than {MAX_SOURCES} sources; gather them into coarser ones."
            )
        if not all(0 <= weight < inf for weight in self.weights.values()):
            raise ValueError(
                "Weights must be finite numbers from 0, such as 0.7 and 0.3."
            )
        if (
            self.n_slots < 0
            or self.block_rows < 1
            or (self.max_epochs is not None and self.max_epochs < 1)
        ):
            raise ValueError(
                "n_slots must not be negative, and block_rows and max_epochs must be positive."
            )


def build_tempered_mixture(
    docs: DataFrame,
    exponent: float = 0.5,
    block_rows: int = 1,
    max_epochs: int | None = None,
) -> Mixture:
    """Build a corpus-sized mixture that weights each source by its document count raised to ``exponent``.

    Large sources are downsampled, small ones are kept in full and repeated, and equally sized sources lose nothing.
    """
    sizes = dict(
        docs.groupBy(col("source").cast("string")).count().take(MAX_SOURCES + 1)
    )
    n_blocks = sum(ceil(size / block_rows) for size in sizes.values())
    return Mixture(
        {source: size**exponent for source, size in sizes.items()},
        n_blocks,
        block_rows,
        max_epochs,
    )


def schedule_blocks(
    spark: SparkSession, scheduler: FairSchedule, n_slots: int
) -> DataFrame:
    """Return each ``slot`` with the ``source_no``, ``block``, ``release`` and ``deadline`` of its assigned block."""
    segment_length = _SEGMENT_SLOTS
    n_segments = 1 + n_slots // segment_length
    n_tasks = min(n_segments, settings.shuffle_partitions(spark))

    def get_segment_slots(segment: int) -> range:
        return range(n_slots)[
            max(segment * segment_length, 0) : (segment + 1) * segment_length
        ]

    def find_previous_low_points(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segment in (
            segment_id for batch in batches for segment_id in batch["id"].to_pylist()
        ):
            low_points = scheduler.low_points(get_segment_slots(segment - 1))
            yield pa.record_batch(
                {
                    "segment": [segment] * len(low_points),
                    "backlog": [*low_points],
                    "time": [*low_points.values()],
                }
            )

    def schedule_segment(low_points: pa.Table) -> pa.Table:
        segments, backlogs, times = low_points.to_pydict().values()
        assignments = np.array(
            [
                *scheduler.serve(
                    get_segment_slots(segments[0]), dict(zip(backlogs, times))
                )
            ],
            np.int64,
        )
        return pa.table(
            dict(
                zip(
                    _SCHEDULE_COLUMNS, assignments.reshape(-1, len(_SCHEDULE_COLUMNS)).T
                )
            )
        )

    segment_ids = spark.range(n_segments, numPartitions=n_tasks)
    low_points = segment_ids.mapInArrow(
        find_previous_low_points, "segment bigint, backlog bigint, time bigint"
    )
    superseded_at = lead("segment", default=n_segments).over(
        Window.partitionBy("backlog").orderBy("segment")
    )
    validity_ranges = low_points.withColumn(
        "segment", sequence("segment", superseded_at - 1)
    )
    by_segment = (
        validity_ranges.withColumn("segment", explode("segment"))
        .repartition(n_tasks, "segment")
        .groupBy("segment")
    )
    return by_segment.applyInArrow(
        schedule_segment, ", ".join(f"{name} bigint" for name in _SCHEDULE_COLUMNS)
    )


def _join_sources(rows: DataFrame, sources: Iterable[tuple], schema: str) -> DataFrame:
    return rows.join(
        broadcast(literal_table(rows.sparkSession, sources, schema)),
        expr("source <=> name"),
        "left",
    )


class _MixturePlan:
    """The non-empty sources with a positive weight, numbered in name order, and the number of slots they can fill."""

    def __init__(self, rows: DataFrame, mixture: Mixture):
        self._spark = rows.sparkSession
        self._block_rows = mixture.block_rows
        names = sorted(
            (name for name, weight in mixture.weights.items() if weight), key=repr
        )
        numbered = _join_sources(rows, enumerate(names), "number int, name string")
        counts = dict(numbered.groupBy("number").count().collect())
        self._supplies = {
            name: counts[number]
            for number, name in enumerate(names)
            if number in counts
        }

        # Parse weights from their string form so that 0.7 and 0.3 give a ratio of exactly 7:3.
        exact_weights = [
            Fraction(str(mixture.weights[name])) for name in self._supplies
        ]
        scale = lcm(*(weight.denominator for weight in exact_weights))
        total = sum(exact_weights)
        self._shares = [weight / total for weight in exact_weights]
        self._fair = FairSchedule([int(w * scale) for w in exact_weights])
        self.n_slots = mixture.n_slots if exact_weights else 0
        for source_no, n_docs in enumerate(
            self._supplies.values() if mixture.max_epochs else ()
        ):
            self.n_slots = min(
                self.n_slots,
                self._fair.release(
                    source_no, mixture.max_epochs * self._n_blocks(n_docs)
                ),
            )
        if self.n_slots < mixture.n_slots or len(exact_weights) < len(names):
            log_args = len(exact_weights), len(names), self.n_slots, mixture.n_slots
            log.warning(
                "%d of %d weighted sources have documents, which fill %d of %d slots.",
                *log_args,
            )

    def _n_blocks(self, n_docs: int) -> int:
        return ceil(n_docs / self._block_rows)

    def ranged(self, rows: DataFrame) -> DataFrame:
        """Assign each row a hash ``range`` from its ``draw``. Sources with a larger size or share get more ranges."""
        n_splits = settings.max_splits(self._spark)
        n_rows = sum(self._supplies.values())
        source_ranges, first_range = [], n_splits
        for source_no, ((name, n_docs), share) in enumerate(
            zip(self._supplies.items(), self._shares)
        ):
            n_ranges = ceil(n_splits * max(share, n_docs / n_rows))
            source_ranges.append((name, source_no, float(share), first_range, n_ranges))
            first_range += n_ranges
        schema = "name string, source_no bigint, target_share double, first_range int, n_ranges int"
        range_expr = f"int(ifnull(first_range, 0) + shiftright(draw * ifnull(n_ranges, {n_splits}), 32))"
        return _join_sources(rows, source_ranges, schema).withColumn(
            "range", expr(range_expr)
        )

    def seats(self, rows_with_range: DataFrame) -> DataFrame:
        """Map each stream position to its document's ``range`` and 1-based row number (``seat``) in that range."""
        range_counts = (
            rows_with_range.filter("source_no IS NOT NULL")
            .groupBy("source_no", "range")
            .count()
        )
        offset_expr = (
            "sum(count) OVER (PARTITION BY source_no ORDER BY range) - count AS before"
        )
        numbered = number_copies(
            repartition_copies(
                range_counts.selectExpr("*", offset_expr).withColumnRenamed(
                    "count", "copies"
                )
            )
        )
        ranked = numbered.selectExpr(
            "source_no", "range", "int(copy_no) AS seat", "before + copy_no - 1 AS rank"
        )

        block_counts = enumerate(map(self._n_blocks, self._supplies.values()))
        block_count_lookup = broadcast(
            literal_table(
                self._spark, block_counts, "source_no bigint, n_blocks bigint"
            )
        )
        scheduled_blocks = schedule_blocks(self._spark, self._fair, self.n_slots).join(
            block_count_lookup, "source_no"
        )
        scheduled_rows = scheduled_blocks.withColumn(
            "own", expr("block % n_blocks")
        ).join(
            ranked.withColumn("own", expr(f"rank DIV {self._block_rows}")).hint(
                "merge"
            ),
            ["source_no", "own"],
        )
        position_expr = (
            f"slot * {self._block_rows} + rank % {self._block_rows} AS position"
        )
        return scheduled_rows.selectExpr(
            "range",
            "seat",
            "block DIV n_blocks AS epoch",
            position_expr,
            *_SCHEDULE_COLUMNS,
        ).drop("source_no")


def _assign_positions(
    docs: DataFrame, mixture: Mixture, seed: int
) -> tuple[DataFrame, int]:
    """Return the packed rows of ``schedule`` and the number of slots.

    Positions are co-partitioned with the documents, so the documents are shuffled only once.
    """
    identity_columns = [name for name in ("doc_id", "text") if name in docs.columns]
    shuffle_key = shiftrightunsigned(xxhash64(lit(seed), *identity_columns), 32)
    rows = pack_columns(docs, source=col("source").cast("string"), draw=shuffle_key)
    plan = _MixturePlan(rows, mixture)
    n_partitions = settings.shuffle_partitions(docs.sparkSession)
    rows_with_range = plan.ranged(rows)
    positions = settle(plan.seats(rows_with_range))

    tie_breakers = [col("row")[name] for name in identity_columns]
    row_number = F.row_number().over(
        Window.partitionBy("range").orderBy("draw", *tie_breakers)
    )
    numbered = rows_with_range.repartitionById(n_partitions, "range").withColumn(
        "seat", row_number
    )
    copartitioned = Joins(positions.rows, strategy="shuffle").sized(
        positions.rows.repartitionById(n_partitions, "range"), positions.n_rows
    )
    return (
        numbered.join(copartitioned, ["range", "seat"], "left").withColumn(
            "in_mixture", isnotnull("slot")
        ),
        plan.n_slots,
    )


def schedule(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Assign each document its positions in a stream interleaved by the ``source`` column.

    Each source's documents are shuffled and split into blocks. Each slot goes to the released block with the earliest
    deadline, with ties broken by source name. Adds the source's ``target_share``, the document's ``epoch`` and
    ``block``, the block's ``release``, ``deadline`` and ``slot``, the document's ``position`` in the stream, and
    ``in_mixture``. In any prefix of the slots, a source's block count differs from its target by less than one.

    A document gets one row per epoch that includes it, or else one row with nulls and ``in_mixture`` false. Null is
    treated as a regular source, and weights of sources without documents are ignored. Duplicate rows are scheduled
    separately, and text breaks ties between null or equal ids. Every text counts as one document regardless of length.
    Empty input returns no rows, and existing columns with the same names are overwritten.
    """
    return unpack_columns(_assign_positions(docs, mixture, seed)[0], *_RESULT_COLUMNS)


def mix_sources(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Return each document unchanged, once per position in ``schedule``, partitioned and sorted by position."""
    scheduled_rows, n_slots = _assign_positions(docs, mixture, seed)
    n_partitions = settings.shuffle_partitions(docs.sparkSession)
    partition_id = expr(
        f"int(position DIV {n_slots * mixture.block_rows // n_partitions + 1})"
    )
    stream = scheduled_rows.filter("in_mixture").select("row", "position")
    return unpack_columns(
        stream.repartitionById(n_partitions, partition_id).sortWithinPartitions(
            "position"
        )
    )
