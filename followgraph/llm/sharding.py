"""Split an ordered corpus into contiguous shards, minimizing the size of the largest shard."""

import logging
from bisect import bisect_left, bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    expr,
    get,
    input_file_block_start,
    input_file_name,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from followgraph import settings
from followgraph.llm.support.columns import digest, pack_columns, unpack_columns, utf8
from followgraph.llm.support.lookups import LookupTable, settle
from followgraph.scaling.running import running_totals

RECORD_OVERHEAD = 16

_GROUPS_PER_PAGE = 128
_PAGES_PER_FETCH = 64
_CACHED_PAGES = 4096
_STRETCH_BYTES = 80

log = logging.getLogger(__name__)


class _TextGroup(NamedTuple):
    """A group of identical texts with index ``number``, occupying the corpus byte range ``[start, stop)``."""

    start: int
    stop: int
    number: int


class _GreedyShardPacker:
    """Packs groups into shards in order, up to a capacity, from a materialized table of their byte ranges.

    A shard ends before the group containing the first byte over capacity, so each pass looks up one group per shard
    regardless of the group count. Groups are fetched in small pages around the expected boundaries, many per Spark job.
    """

    def __init__(self, groups: DataFrame, n_groups: int, n_bytes: int, n_shards: int):
        self._groups = groups.select(*_TextGroup._fields)
        self._n_groups = n_groups
        self._n_bytes = n_bytes
        self._n_shards = n_shards
        self._page_bytes = _GROUPS_PER_PAGE * n_bytes // n_groups
        self._pages: dict[int, list[_TextGroup]] = {}

    def first_groups(self, capacity: int) -> list[int] | None:
        """Return the index of each shard's first group, or None if the groups do not fit in the available shards.

        A group that exceeds the capacity by itself gets its own shard.
        """
        boundaries, start, group_idx = [], 0, 0
        while len(boundaries) < self._n_shards:
            boundaries.append(group_idx)
            if start + capacity >= self._n_bytes or group_idx == self._n_groups - 1:
                return boundaries
            expected_offsets = range(start + capacity, self._n_bytes, capacity)[
                : self._n_shards - len(boundaries) + 1
            ]
            overflow = self._group_at(expected_offsets)
            start, group_idx = (
                (overflow.start, overflow.number)
                if overflow.number > group_idx
                else (overflow.stop, group_idx + 1)
            )
        return None

    def _group_at(self, offsets: range) -> _TextGroup:
        """Return the group containing the first offset. The remaining offsets are prefetch hints."""
        if offsets[0] // self._page_bytes not in self._pages:
            if len(self._pages) > _CACHED_PAGES:
                self._pages.clear()
            self._fetch(
                {offset // self._page_bytes for offset in offsets[:_PAGES_PER_FETCH]}
                - self._pages.keys()
            )
        page = self._pages[offsets[0] // self._page_bytes]
        return page[bisect_right(page, offsets[0], key=lambda group: group.start) - 1]

    def _fetch(self, pages: set[int]) -> None:
        byte_ranges = {
            page: (page * self._page_bytes, (page + 1) * self._page_bytes)
            for page in pages
        }
        overlap_filter = " OR ".join(
            f"(stop > {low} AND start < {high})" for low, high in byte_ranges.values()
        )
        groups = sorted(
            _TextGroup(*row) for row in self._groups.filter(overlap_filter).collect()
        )
        for page, (low, high) in byte_ranges.items():
            self._pages[page] = [
                group for group in groups if group.stop > low and group.start < high
            ]


def _find_shard_boundaries(groups: DataFrame, n_shards: int) -> list[int]:
    """Return the rank of each shard's first document, at the smallest capacity for which greedy packing succeeds."""
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, not {n_shards}")
    n_groups, n_bytes, max_group_bytes = groups.agg(
        count("*"), F.max("stop"), expr("max(stop - start)")
    ).first()
    if not n_groups:
        return [0]
    n_shards = min(n_shards, n_groups)
    packer = _GreedyShardPacker(groups, n_groups, n_bytes, n_shards)
    capacities = range(1, n_bytes // n_shards + max_group_bytes + 1)
    capacity = capacities[
        bisect_left(
            capacities,
            True,
            key=lambda candidate: packer.first_groups(candidate) is not None,
        )
    ]
    log.info(
        "Shards hold up to %d bytes; the largest group has %d.",
        capacity,
        max_group_bytes,
    )

    # Give each unused shard one of the trailing groups. This never makes a shard larger.
    padded_boundaries = packer.first_groups(capacity) + [n_groups] * n_shards
    boundaries = [
        min(padded_boundaries[shard], n_groups - n_shards + shard)
        for shard in range(n_shards)
    ]
    return sorted(
        row.first_rank
        for row in groups.filter(col("number").isin(boundaries)).collect()
    )


def _compute_group_layout(rows: DataFrame) -> DataFrame:
    """Order the salted subgroups and return each one's first row rank and the position of its group."""
    subgroups = rows.groupBy("digest", "piece").agg(
        F.min("order").alias("order"),
        count("*").alias("n_rows"),
        F.sum("size").alias("n_bytes"),
    )
    group_window = Window.partitionBy("digest")
    is_first_subgroup = col("piece") == F.min("piece").over(group_window)
    group_bytes = when(
        is_first_subgroup, F.sum("n_bytes").over(group_window)
    ).otherwise(0)
    grouped = settle(
        subgroups.withColumns(
            {"order": F.min("order").over(group_window), "n_bytes": group_bytes}
        )
    )
    totals = {"stop": "n_bytes", "n_ranked": "n_rows", "n_opened": "int(n_bytes > 0)"}
    with_totals = running_totals(grouped.rows, ["order", "digest", "piece"], **totals)
    group_cols = "stop - n_bytes AS start", "stop", "n_opened - 1 AS number"
    layout = settle(
        with_totals.selectExpr(
            "digest", "piece", "n_ranked - n_rows AS first_rank", *group_cols
        )
    )
    grouped.discard()
    return layout.rows


def _floor_index(ordered: list[int], value: Column) -> Column:
    """Return the index of the last element of ``ordered`` that is at most ``value``, using binary search."""
    steps = lit([1 << bit for bit in reversed(range(len(ordered).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda idx, step: when(
            get(lit(ordered), idx + step) <= value, idx + step
        ).otherwise(idx),
    )


def _record_size() -> Column:
    return length(utf8()).cast("bigint") + RECORD_OVERHEAD


def _add_shard_and_slot(ranked: DataFrame, first_ranks: list[int]) -> DataFrame:
    sharded = ranked.withColumn("shard", _floor_index(first_ranks, col("rank")))
    return unpack_columns(
        sharded, "size", "shard", slot=col("rank") - get(lit(first_ranks), "shard")
    )


def stored_order() -> Column:
    """Return a sort key for the order in which Spark wrote a table: by part file, then by position in the file."""
    part = regexp_extract(input_file_name(), r"part-(\d+)[^/]*$", 1).try_cast("bigint")
    split = input_file_block_start()
    row = monotonically_increasing_id()
    return struct(part.alias("part"), split.alias("split"), row.alias("row"))


def assign_shards(
    docs: DataFrame, n_shards: int, order: Column | None = None, keep_text: bool = True
) -> DataFrame:
    """Add each document's ``size`` (UTF-8 bytes plus 16), its ``shard``, and its zero-based ``slot`` in the shard.

    Identical texts form a group that is never split and is positioned at its first member in ``order`` (default
    ``doc_id``). Shards are contiguous ranges of groups, chosen to minimize the largest shard. A group larger than the
    shard capacity gets its own shard, and the remaining shards are balanced without it. No shard is empty unless
    there are fewer groups than shards. If ``keep_text`` is false, ``text`` is dropped and no text is shuffled.

    Null and empty texts form one group. Null sort keys come first, and ties are broken by text digest. Very long
    texts are never split. Duplicate rows each get their own slot. Empty input returns no rows, and conflicting
    columns are overwritten.
    """
    # Salt each group before ranking, so that no single task handles all copies of a heavily duplicated text.
    salt = pmod(xxhash64("doc_id"), lit(settings.shuffle_partitions(docs.sparkSession)))
    order = col("doc_id") if order is None else order
    rows = pack_columns(
        docs, digest=digest(utf8()), piece=salt, size=_record_size(), order=order
    )
    if not keep_text:
        rows = rows.withColumn("row", col("row").dropFields("text"))
    layout = _compute_group_layout(rows)
    first_ranks = _find_shard_boundaries(layout.filter("stop > start"), n_shards)

    with_first_rank = rows.join(
        layout.select("digest", "piece", "first_rank").hint("merge"),
        ["digest", "piece"],
    )
    rank_in_subgroup = (
        row_number().over(Window.partitionBy("digest", "piece").orderBy("order")) - 1
    )
    return _add_shard_and_slot(
        with_first_rank.withColumn("rank", col("first_rank") + rank_in_subgroup),
        first_ranks,
    )


def shard_in_stored_order(docs: DataFrame, n_shards: int) -> DataFrame:
    """Like ``assign_shards``, but preserve the row order of a stored table, such as a mixture with repeated documents.

    Each row is its own group and stays in its partition: only sizes are shuffled, and each file split's rank offset is
    joined back. Raises if two scans split the table differently. Edge cases are handled as in ``assign_shards``.
    """
    task = struct(
        xxhash64(input_file_name()).alias("file"),
        spark_partition_id().alias("partition"),
    )
    rows = pack_columns(
        docs, size=_record_size(), order=stored_order(), task=task
    ).selectExpr(
        "row",
        "size",
        "struct(order.part, task.file, order.split, task.partition) AS stretch",
        "order.row AS place",
    )
    sizes = settle(rows.drop("row"))
    with_totals = running_totals(
        sizes.rows, ["stretch", "place"], stop="size", n_ranked="1"
    )
    rank_cols = "n_ranked - 1 AS number", "n_ranked - 1 AS first_rank"
    groups = settle(
        with_totals.selectExpr(
            "stretch", "place", "stop - size AS start", "stop", *rank_cols
        )
    )
    file_splits = groups.rows.groupBy("stretch").agg(
        expr("min(number - place) AS shift"),
        expr("max(place) AS last_place"),
        expr("count(*) AS uses"),
    )
    rank_offsets = LookupTable(file_splits, "stretch", _STRETCH_BYTES)
    first_ranks = _find_shard_boundaries(groups.rows, n_shards)
    for temp_table in sizes, groups:
        temp_table.discard()
    rank_sql = "IF(place <= last_place, place + shift, raise_error('Write the stream to a table before it is cut.'))"
    return _add_shard_and_slot(
        rank_offsets.onto(rows, "left").withColumn("rank", expr(rank_sql)), first_ranks
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of ``assign_shards`` to new partition directories ``shard=<n>/file=<m>``, each sorted by slot.

    An existing ``file`` column is preserved: underscores are appended to the partition column name until it is unique.
    """
    file_col = "file"
    existing_cols = {name.lower() for name in sharded.columns}
    while file_col in existing_cols:
        file_col += "_"
    with_file_idx = sharded.withColumn(file_col, expr(f"slot DIV {rows_per_file}"))
    sorted_rows = with_file_idx.repartition("shard", file_col).sortWithinPartitions(
        "shard", file_col, "slot"
    )
    sorted_rows.write.partitionBy("shard", file_col).parquet(path)
