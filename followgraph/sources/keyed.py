"""Parquet tables clustered by id, so that a batch reads only the data it affects.

Small tables are sorted by id. Large tables are sorted by a hash of the id and partitioned into buckets by the hash's
leading bits. Partition pruning then limits a scan to the batch's buckets. For small id sets, Parquet also skips pages.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from followgraph import settings
from followgraph.sources.tables import read_parquet

# Limits both the partition folders per table and the list of buckets that a batch collects to the driver.
MAX_BUCKETS = 1 << 18

# Above this many ids, an id filter costs more to plan than it saves, so their buckets are read in full.
_MAX_LISTED_IDS = 512

_HASH_BITS = 31


def n_buckets_for(spark: SparkSession, n_rows: int) -> int:
    """Return the bucket count for a table of ``n_rows``: a power of two, where 1 means unpartitioned."""
    return min(1 << (n_rows // settings.bucket_rows(spark)).bit_length(), MAX_BUCKETS)


def _with_hash(rows: DataFrame, column: str) -> DataFrame:
    return rows.selectExpr(
        "*",
        f"int(shiftrightunsigned(xxhash64(bigint({column})), {64 - _HASH_BITS})) AS id_hash",
    )


def _bucket(n_buckets: int) -> Column:
    return expr(f"int(id_hash DIV {2**_HASH_BITS // n_buckets}) AS bucket")


def sort_with_tiebreakers(
    rows: DataFrame, *columns: str, n_tasks: int | None = None
) -> DataFrame:
    """Sort by ``columns``. The remaining columns break ties, so that a hub's rows are spread across many tasks."""
    order = [*columns, *(name for name in rows.columns if name not in columns)]
    return (
        rows.repartitionByRange(n_tasks, *order).sortWithinPartitions(*order)
        if n_tasks
        else rows.orderBy(*order)
    )


def write_keyed(rows: DataFrame, column: str, n_buckets: int, path: str) -> None:
    """Write a new table clustered by the id in ``column``."""
    if n_buckets == 1:
        sort_with_tiebreakers(rows, column).write.parquet(path)
    else:
        bucketed = _with_hash(rows, column).select("*", _bucket(n_buckets))
        n_tasks = settings.n_tasks_for(
            rows.sparkSession, n_buckets * settings.bucket_rows(rows.sparkSession)
        )
        sort_with_tiebreakers(
            bucketed, "bucket", "id_hash", n_tasks=n_tasks
        ).write.partitionBy("bucket").parquet(path)


def _search_tree_sql(column: str, ids: list[int]) -> str:
    if len(ids) <= 8:
        return f"{column} IN ({', '.join(map(str, ids))})" if ids else "false"
    lower = ids[: len(ids) // 2]
    upper = ids[len(ids) // 2 :]
    lower_sql = _search_tree_sql(column, lower)
    upper_sql = _search_tree_sql(column, upper)
    return f"(({column} < {upper[0]} AND {lower_sql}) OR ({column} >= {upper[0]} AND {upper_sql}))"


def build_id_filter(column: str, ids: list[int] | None) -> Column:
    """Build a predicate that ``column`` is in the sorted ``ids``. None means too many to list, and matches all rows.

    Parquet prunes a long IN list only by its min and max. A binary search tree also skips the pages between the ids.
    """
    return lit(True) if ids is None else expr(_search_tree_sql(column, ids))


class AffectedIds:
    """The ids in a saved single-column batch. ``ids`` and ``hashes`` list them, or are None if there are too many."""

    def __init__(self, ids: DataFrame):
        self._hashed = _with_hash(ids.toDF("id"), "id")
        id_rows = self._hashed.distinct().take(_MAX_LISTED_IDS + 1)
        within_limit = len(id_rows) <= _MAX_LISTED_IDS
        self.ids = sorted(row.id for row in id_rows) if within_limit else None
        self.hashes = sorted({row.id_hash for row in id_rows}) if within_limit else None
        self._buckets = {1: [0]}

    def buckets(self, n_buckets: int) -> list[int]:
        """Return the buckets that contain the ids in a table with ``n_buckets`` buckets."""
        if n_buckets not in self._buckets:
            distinct_buckets = (
                self._hashed.select(_bucket(n_buckets)).distinct().collect()
            )
            self._buckets[n_buckets] = [row.bucket for row in distinct_buckets]
        return self._buckets[n_buckets]

    def share(self, n_buckets: int) -> float:
        """Return the fraction of a table's buckets that must be read."""
        return len(self.buckets(n_buckets)) / n_buckets


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: str,
    n_buckets: int,
    affected: AffectedIds | None,
) -> DataFrame:
    """Read a partitioned table. If ``affected`` is given, prune the scan to the rows that may match those ids."""
    rows = read_parquet(spark, [path], f"{schema}, id_hash int, bucket int")
    if affected:
        in_list = ", ".join(map(str, affected.buckets(n_buckets)))
        rows = rows.filter(f"bucket IN ({in_list})" if in_list else "false").filter(
            build_id_filter("id_hash", affected.hashes)
        )
    return rows.drop("id_hash", "bucket")
