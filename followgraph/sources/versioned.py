"""Exactly-once appends and upserts on plain Parquet, for micro-batches and incremental loads."""

from bisect import bisect_left
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from followgraph.errors import IncompleteInputError
from followgraph.sources import files
from followgraph.sources.keyed import (
    AffectedIds,
    sort_with_tiebreakers,
    n_buckets_for,
    read_buckets,
    build_id_filter,
    write_keyed,
)
from followgraph.sources.parts import Part, Parts
from followgraph.sources.scratch import save, scratch_scope
from followgraph.sources.tables import read_parquet

# Retain superseded parts for this many more batches so that in-flight reads can finish.
_GRACE_VERSIONS = 16


def latest_per_key(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return an upsert resolver that keeps the row with the highest ``version`` for each key."""

    def resolve(changes: DataFrame) -> DataFrame:
        latest_values = [
            max_by(name, "version").alias(name)
            for name in changes.columns
            if name not in keys
        ]
        return changes.groupBy(*keys).agg(*latest_values)

    return resolve


def get_table_kind(spark: SparkSession, folder: str) -> str | None:
    """Return the ``kind`` of the versioned table in ``folder``, or None if it has no table that other jobs may read."""
    return next(
        (
            name.removeprefix("_KIND-")
            for name in files.list_names(spark, folder, "_KIND-*")
        ),
        None,
    )


class VersionedTable:
    """A table that commits each batch of changes as a new version, numbered from 0.

    ``resolve`` merges changes into current rows, for example by keeping the latest row per key; without it the
    table is append-only. Compaction is tiered: every ``fan_in``-th batch compacts the preceding parts, and likewise
    at each higher tier. A part's name records its first version, which locates the previous part, so the table folder
    is never listed and reads and commits open few parts regardless of history length. Superseded parts written by
    this instance are deleted. Rows are sorted by ``sorted_by`` for range scans, or bucketed by ``keyed_by`` for
    id lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame] = lambda changes: changes,
        fan_in: int = 16,
        sorted_by: str | None = None,
        keyed_by: str | None = None,
        kind: str | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._resolve = resolve
        self._fan_in = fan_in
        self._sorted_by = keyed_by or sorted_by
        self._keyed_by = keyed_by
        self._kind = kind
        self._written: dict[range, files.OwnedFolder] = {}

    def _part(self, version: int) -> Part | None:
        return Parts(self._spark, f"{self._folder}/version-{version}").latest()

    def _is_unused(self, version: int) -> bool:
        return not files.exists(self._spark, f"{self._folder}/_begun/{version}")

    def next_version(self) -> int:
        """Return the version after the last committed one, or 0 for a new table."""
        upper_bound = 1
        while not self._is_unused(upper_bound):
            upper_bound *= 2
        n_started = bisect_left(range(upper_bound), True, key=self._is_unused)
        return (
            n_started - 1 if n_started and not self._part(n_started - 1) else n_started
        )

    def _layout(self, before: int | None, since: int = 0) -> dict[str, int]:
        """Return a mapping from path to bucket count for the parts that cover a version range."""
        layout = {}
        stop = self.next_version() if before is None else before
        while stop > since:
            if not (part := self._part(stop - 1)):
                raise IncompleteInputError(
                    f"Version {stop - 1} of {self._folder} is unfinished or has expired."
                )
            first_version, _, n_buckets = part.key.removeprefix("from-").partition(
                "-in-"
            )
            layout[part.path], stop = int(n_buckets or 1), int(first_version)
        return layout

    def n_buckets(self, before: int | None = None) -> int:
        """Return the bucket count of the largest part."""
        return max(self._layout(before).values(), default=1)

    def changes(
        self,
        before: int | None = None,
        since: int = 0,
        touched: AffectedIds | None = None,
    ) -> DataFrame:
        """Return the unresolved changes. A batch passes its version as ``before`` so retries read the same snapshot.

        With ``touched``, a keyed table returns all rows for those ids, plus any other rows it cannot prune.
        """
        layout = self._layout(before, since)
        unbucketed = read_parquet(
            self._spark, [path for path in layout if layout[path] == 1], self._schema
        )
        if touched:
            unbucketed = unbucketed.filter(build_id_filter(self._keyed_by, touched.ids))
        bucketed = (
            read_buckets(self._spark, path, self._schema, n, touched)
            for path, n in layout.items()
            if n > 1
        )
        return reduce(DataFrame.union, bucketed, unbucketed)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the snapshot preceding version ``before``."""
        return self._resolve(self.changes(before))

    def commit(
        self,
        version: int,
        changes: DataFrame,
        keep: str = "true",
        n_buckets: int | None = None,
    ) -> bool:
        """Commit a batch of changes. Return False without writing if the version is already committed.

        Existing rows that fail the SQL predicate ``keep`` are dropped during compaction. A keyed table materializes
        rows to count them before bucketing. For rows that are already stored, pass ``n_buckets`` to skip that step.
        """
        n_versions = 1
        while (version + 1) % (n_versions * self._fan_in) == 0:
            n_versions *= self._fan_in
        first_version = version + 1 - n_versions
        if version < self.next_version():
            return False
        if first_version < version:
            changes = self._resolve(
                changes.unionByName(
                    self.changes(version, since=first_version).filter(keep)
                )
            )
        self._write(range(first_version, version + 1), changes, n_buckets)
        return True

    def replace(self, version: int, df: DataFrame) -> bool:
        """Like ``commit``, but overwrite the table with a full snapshot. Do not mix the two on one table."""
        if version < self.next_version():
            return False
        self._write(range(version + 1), df)
        return True

    @scratch_scope()
    def _add_part(
        self, parts: Parts, versions: range, df: DataFrame, n_buckets: int | None
    ) -> None:
        """Write a part in the table's layout, if it has one.

        Deltas are only sorted within partitions. Initial and compacted parts are bucketed or globally sorted.
        """
        key = f"from-{versions.start}"
        is_delta = len(versions) == 1 and versions.start > 0
        if self._keyed_by and not is_delta:
            if n_buckets is None:
                materialized = save(df)
                df = materialized.rows
                n_buckets = n_buckets_for(self._spark, materialized.n_rows)
            parts.add(
                f"{key}-in-{n_buckets}",
                partial(write_keyed, df, self._keyed_by, n_buckets),
            )
            return
        if self._sorted_by:
            df = (
                df.sortWithinPartitions(self._sorted_by)
                if is_delta
                else sort_with_tiebreakers(df, self._sorted_by)
            )
        parts.add(key, df.write.parquet)

    def _write(
        self, versions: range, df: DataFrame, n_buckets: int | None = None
    ) -> None:
        last_version = versions[-1]
        if self._kind and last_version == 0:
            files.touch(self._spark, f"{self._folder}/_KIND-{self._kind}")
        files.touch(self._spark, f"{self._folder}/_begun/{last_version}")
        if not files.exists(
            self._spark, folder := f"{self._folder}/version-{last_version}"
        ):
            self._written[versions] = files.OwnedFolder(self._spark, folder)
        self._add_part(Parts(self._spark, folder), versions, df, n_buckets)

        expired_versions = next(
            (
                span[:-1]
                for span in self._written
                if span[-1] == last_version - _GRACE_VERSIONS
            ),
            (),
        )
        for superseded in [
            span for span in self._written if span[-1] in expired_versions
        ]:
            self._written.pop(superseded).remove()
