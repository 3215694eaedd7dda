"""Materialization of intermediate results, and lookup joins that handle skewed keys."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from followgraph import settings
from followgraph.sources.scratch import Saved, save

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-row hash table overhead: a copy of the key, two headers and a slot.
_ENTRY_BYTES = 96
_TASK_HASH_BYTES = 32 * settings.MIB
_UNSPLIT_USES = 128

_shuffle_cleanup_lock = Lock()
_shuffle_cleanup_refcounts: Counter[SparkSession] = Counter()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the session's last thread exits the block. Leave it on if the user set it."""
    with _shuffle_cleanup_lock:
        if (
            owns_setting := spark in _shuffle_cleanup_refcounts
            or spark.conf.get(_FREE_SHUFFLES) != "true"
        ):
            _shuffle_cleanup_refcounts[spark] += 1
            spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            _shuffle_cleanup_refcounts[spark] -= owns_setting
            if not _shuffle_cleanup_refcounts[spark]:
                del _shuffle_cleanup_refcounts[spark]
                if owns_setting:
                    spark.conf.set(_FREE_SHUFFLES, "false")


def settle(rows: DataFrame, **measures: Column) -> Saved:
    """Materialize ``rows`` in the shared directory and clean up the shuffle files, which are no longer needed."""
    with _enable_shuffle_cleanup(rows.sparkSession):
        return save(rows, **measures)


class LookupTable:
    """A materialized lookup table with one row per join ``key``.

    The ``uses`` column estimates how many rows on the other side of the join have each key. ``extra_bytes`` is the
    size of a row's strings and arrays. The table is broadcast if its measured size is within the session's
    ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are shuffled and hot keys are salted.
    """

    def __init__(self, table: DataFrame, key: str, extra_bytes: Column | int = 0):
        self._spark = table.sparkSession
        self._key = key
        row_bytes = (
            lit(extra_bytes).cast("bigint") + _ENTRY_BYTES + 8 * len(table.columns)
        )
        self._saved = settle(
            table,
            n_bytes=F.sum(row_bytes),
            all_uses=F.sum("uses"),
            most_uses=F.max("uses"),
        )
        self._measures = {
            name: value or 0 for name, value in self._saved.measures.items()
        }
        self.rows, self.n_rows, self.n_uses = (
            self._saved.rows,
            self._saved.n_rows,
            self._measures["all_uses"],
        )

    def onto(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join the lookup table to ``rows``, dropping its ``uses`` column."""
        table = self.rows
        key = self._key
        n_bytes = self._measures["n_bytes"]
        if n_bytes <= self._spark._jconf.autoBroadcastJoinThreshold():
            return rows.join(broadcast(table.drop("uses")), key, how)
        join_hint = (
            "shuffle_hash"
            if n_bytes < _TASK_HASH_BYTES * settings.shuffle_partitions(self._spark)
            else "merge"
        )
        rows_per_salt = 1 + max(
            _UNSPLIT_USES, self.n_uses // settings.max_splits(self._spark)
        )
        if self._measures["most_uses"] <= rows_per_salt:
            return rows.join(table.drop("uses").hint(join_hint), key, how)

        # Round each key's salt count up to a power of two. Fewer than max_splits keys need salting.
        n_salts = expr(
            f"IF(uses > {rows_per_salt}, int(pow(2, ceil(log2(uses / {rows_per_salt})))), 1)"
        )
        n_salts_by_key = lit(1)
        for n, hot_keys in (
            table.filter(col("uses") > rows_per_salt)
            .groupBy(n_salts)
            .agg(collect_list(key))
            .collect()
        ):
            n_salts_by_key = when(col(key).isin(hot_keys), n).otherwise(n_salts_by_key)
        # Exclude the packed input columns, which may have unhashable types.
        hash_cols = [name for name in rows.columns if name != "row"]
        salted = rows.withColumn(
            "salt", pmod(F.hash(spark_partition_id(), *hash_cols), n_salts_by_key)
        )
        replicated = table.withColumn(
            "salt", explode(sequence(lit(0), n_salts - 1))
        ).drop("uses")
        return salted.join(replicated.hint(join_hint), [key, "salt"], how).drop("salt")

    def discard(self) -> None:
        """Delete the table's files. Call this only when no pending query reads them."""
        self._saved.discard()
