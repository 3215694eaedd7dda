"""Joins on account ids: broadcast small tables, otherwise shuffle and salt the hot keys (hubs)."""

import logging
from collections.abc import Sequence
from functools import cached_property
from math import ceil
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from followgraph import settings
from followgraph.scaling.sieves import (
    BITS_PER_KEY,
    BLOCK_BITS,
    MIN_BITS_PER_KEY,
    BloomFilter,
)
from followgraph.sources.scratch import Saved, save

Strategy = Literal["auto", "shuffle", "broadcast"]

SALT = "_salt"

_REQUESTED_BROADCAST_FACTOR = 16

# Hash table overhead per row: a copy of a two-id key, a header, a pointer, and up to four 16-byte slots.
HASH_ENTRY_BYTES = 104

# Each Bloom filter block is stored as a row holding a block number and an array.
_BLOCK_BYTES = HASH_ENTRY_BYTES + 40 + BLOCK_BITS // 8

# Together these limit the hub detection sample to two million rows.
_MAX_HUBS_PER_COLUMN = 10_000
_SAMPLED_ROWS_PER_HUB = 200

_SALTS_PER_SPLIT = 4

log = logging.getLogger(__name__)


def row_bytes(df: DataFrame) -> int:
    """Return the size in bytes of one row in a join's hash table, assuming fixed-width columns."""
    return HASH_ENTRY_BYTES + 8 * (1 + len(df.columns))


def all_columns_in(ids: Sequence[int], *columns: str) -> Column:
    """Return a predicate that is true when every column's value is in ``ids``."""
    id_literals = ", ".join(f"{value}L" for value in ids)
    return expr(
        " AND ".join(f"{name} IN ({id_literals})" for name in columns)
        if ids
        else "false"
    )


def deterministic_salt(rows: DataFrame, n_salts: Column) -> Column:
    """Return a salt for each row. Duplicate rows in different input partitions can get different salts.

    The salt depends on a row's values and partition id, never on row order, so it is stable across task retries.
    """
    return pmod(F.hash(spark_partition_id(), *rows.columns), n_salts).cast("int")


class Joins:
    """Skew-aware joins for rows whose join keys are distributed like the id columns of ``ids``.

    Table sizes come from exact counts or upper bounds, never estimates. The ``"auto"`` strategy broadcasts tables
    up to the session's threshold, ``"broadcast"`` up to 16 times that, and ``"shuffle"`` never broadcasts.
    Larger tables fall back to a shuffle join. The strategy does not affect results.
    """

    def __init__(
        self, ids: DataFrame, n_rows: int | None = None, strategy: Strategy = "auto"
    ):
        if strategy not in get_args(Strategy):
            raise ValueError(
                f"strategy must be one of {get_args(Strategy)}, not {strategy!r}"
            )
        self._ids = ids
        self._known_rows = n_rows
        self._strategy = strategy
        self._spark = ids.sparkSession
        factor = {"auto": 1, "shuffle": 0, "broadcast": _REQUESTED_BROADCAST_FACTOR}[
            strategy
        ]
        self._broadcast_bytes = settings.broadcast_bytes(self._spark, factor)

    @classmethod
    def over(cls, saved: Saved, *id_columns: str) -> "Joins":
        """Create an instance from a saved table's id columns, which default to ``src`` and ``dst``."""
        return cls(saved.rows.select(*(id_columns or ("src", "dst"))), saved.n_rows)

    @cached_property
    def n_rows(self) -> int:
        """The row count of ``ids``."""
        return self._ids.count() if self._known_rows is None else self._known_rows

    @property
    def max_ids(self) -> int:
        """An upper bound on the number of distinct ids."""
        return self.n_rows * len(self._ids.columns)

    @cached_property
    def _hub_shares(self) -> dict[int, float]:
        """Each hub's share of the rows, estimated from a sample of bounded size."""
        max_hubs = min(settings.max_splits(self._spark), _MAX_HUBS_PER_COLUMN)
        hub_threshold = max(settings.group_rows(self._spark), self.n_rows / max_hubs)
        if self.max_ids < hub_threshold:
            return {}
        fraction = min(1.0, _SAMPLED_ROWS_PER_HUB / hub_threshold)
        sampled_ids = self._ids.sample(fraction, seed=0).select(
            explode(array(*self._ids.columns)).alias("id")
        )
        hub_counts = (
            sampled_ids.dropna()
            .groupBy("id")
            .count()
            .filter(col("count") >= hub_threshold * fraction)
        )
        return {
            hub: count / fraction / self.n_rows
            for hub, count in sorted(hub_counts.collect())
        }

    @property
    def hubs(self) -> list[int]:
        """The few ids frequent enough to skew a shuffle. Missing one affects performance, not correctness."""
        return list(self._hub_shares)

    @property
    def is_lopsided(self) -> bool:
        """Whether any single id has more rows than an average shuffle partition."""
        return max(
            self._hub_shares.values(), default=0
        ) > 1 / settings.shuffle_partitions(self._spark)

    def fits(self, n_bytes: int) -> bool:
        """Return whether ``n_bytes`` is below the broadcast threshold."""
        return n_bytes < self._broadcast_bytes

    def measured(self, df: DataFrame, at_most: int) -> tuple[DataFrame, int]:
        """Return ``df`` and a row count bound. Materialize and count it if ``at_most`` is too large to broadcast."""
        if self.fits(at_most * row_bytes(df)):
            return df, at_most
        saved = save(df)
        return saved.rows, saved.n_rows

    def for_shuffle(self, df: DataFrame, n_bytes: int) -> DataFrame:
        """Hint a shuffle hash join if the partitions of ``df`` are small, else a sort-merge join, which can spill."""
        if self._strategy == "broadcast":
            log.warning(
                "A table of up to %d bytes is too large to broadcast; shuffling it.",
                n_bytes,
            )
        fits_in_memory = n_bytes < settings.task_hash_bytes(
            self._spark
        ) * settings.shuffle_partitions(self._spark)
        return df.hint("shuffle_hash" if fits_in_memory else "merge")

    def sized(self, df: DataFrame, at_most: int) -> DataFrame:
        """Add a size-based join hint to ``df``, for a join that has no hot keys."""
        n_bytes = at_most * row_bytes(df)
        return broadcast(df) if self.fits(n_bytes) else self.for_shuffle(df, n_bytes)

    def _n_salts(self, keys: Sequence[str]) -> Column:
        """Return a salt count proportional to hub frequency. A composite key is at most as frequent as its rarest id."""
        n_salts = _SALTS_PER_SPLIT * settings.max_splits(self._spark)
        salt_map = f"map({', '.join(f'{hub}L, {ceil(share * n_salts)}' for hub, share in self._hub_shares.items())})"
        min_salts = expr(
            f"array_min(array({', '.join(f'{salt_map}[{key}]' for key in keys)}))"
        )
        return when(all_columns_in(self.hubs, *keys), min_salts).otherwise(1)

    def salted(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Add a salt column that spreads rows with hub keys across partitions."""
        return rows.withColumn(SALT, deterministic_salt(rows, self._n_salts(keys)))

    def replicated(self, df: DataFrame, *keys: str) -> DataFrame:
        """Replicate rows with hub keys once per salt value."""
        return df.withColumn(SALT, explode(sequence(lit(0), self._n_salts(keys) - 1)))

    def lookup(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        *keys: str,
        how: str = "inner",
        at_most: int | None = None,
    ) -> DataFrame:
        """Join ``rows``, which may be skewed, with a ``lookup_df`` that has few rows per join key.

        ``at_most`` bounds the row count of ``lookup_df``; the default assumes one row per account.
        """
        at_most = self.max_ids if at_most is None else at_most
        n_bytes = at_most * row_bytes(lookup_df)
        if self.fits(n_bytes) or not self.hubs:
            return rows.join(self.sized(lookup_df, at_most), list(keys), how)
        replicated_df = self.for_shuffle(self.replicated(lookup_df, *keys), n_bytes)
        return (
            self.salted(rows, *keys).join(replicated_df, [*keys, SALT], how).drop(SALT)
        )

    def attach(
        self,
        rows: DataFrame,
        accounts: DataFrame,
        *keys: str,
        at_most: int | None = None,
    ) -> DataFrame:
        """Left join a per-``vertex`` table on each id column in ``keys``, adding its columns as ``<key>_<column>``."""
        for key in keys:
            aliases = [
                key if name == "vertex" else f"{key}_{name}"
                for name in accounts.columns
            ]
            rows = self.lookup(
                rows, accounts.toDF(*aliases), key, how="left", at_most=at_most
            )
        return rows

    def sieve(self, keys_df: DataFrame, at_most: int) -> BloomFilter | None:
        """Build a Bloom filter if ``keys_df`` is too large to broadcast and an effective filter is not."""
        n_blocks = min(
            ceil(at_most * BITS_PER_KEY / BLOCK_BITS),
            self._broadcast_bytes // _BLOCK_BYTES,
        )
        if (
            self.fits(at_most * row_bytes(keys_df))
            or n_blocks * BLOCK_BITS <= at_most * MIN_BITS_PER_KEY
        ):
            return None
        return BloomFilter(keys_df, n_blocks)

    def sift(self, df: DataFrame, keys_df: DataFrame, at_most: int) -> DataFrame:
        """Before a shuffle join, use a Bloom filter, if available, to drop most rows with no match in ``keys_df``."""
        bloom_filter = self.sieve(keys_df, at_most)
        return bloom_filter.sift(df, keys_df.columns) if bloom_filter else df

    def narrow(self, df: DataFrame, keys_df: DataFrame, at_most: int) -> DataFrame:
        """Prefilter a large ``df`` during the scan, if ``keys_df`` or its Bloom filter can be broadcast.

        All rows with a matching key are kept. For any other key, either all rows are kept or none.
        """
        if self.fits(at_most * row_bytes(keys_df)):
            return df.join(broadcast(keys_df), keys_df.columns, "left_semi")
        return self.sift(df, keys_df, at_most)


def with_has_edge(
    probes: Saved, edges: DataFrame, n_edges: int | None = None
) -> DataFrame:
    """Add ``has_edge``, flagging whether each (``src``, ``dst``) pair is in a stored table of distinct ``edges``.

    A small probe set needs one edge scan and no shuffle. A large one also counts the edges unless ``n_edges`` is given.
    """
    joins = Joins.over(probes)
    keys_df = probes.rows.select("src", "dst")
    candidate_edges = joins.narrow(
        edges.selectExpr("src", "dst", "true AS has_edge"), keys_df, probes.n_rows
    )
    at_most = (
        probes.n_rows
        if joins.fits(probes.n_rows * row_bytes(keys_df))
        else n_edges or edges.count()
    )
    return joins.lookup(
        probes.rows, candidate_edges, "src", "dst", how="left", at_most=at_most
    ).fillna(False, "has_edge")
