"""Intermediate tables in the cluster's shared checkpoint folder.

Saving a table truncates the lineage of an iterative job, protects it from executor loss, and records its exact
row count, which is used to choose the next join strategy.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from followgraph.errors import MissingSharedDirectoryError
from followgraph.settings import is_local, shuffle_partitions
from followgraph.sources.files import OwnedFolder

_ROWS_PER_FILE = 100_000
_WORTH_GATHERING = 16
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[str, OwnedFolder] = {}
_scope: ContextVar[list[OwnedFolder]] = ContextVar("scratch_scope")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. It is required except in local mode, which can use the temp folder."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_local(spark):
        return f"file://{tempfile.gettempdir()}"
    raise MissingSharedDirectoryError(
        "Set spark.checkpoint.dir to a folder that all executors can reach."
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this run's scratch folder, which is removed when the application ends."""
    root = get_checkpoint_root(spark)
    if root not in _run_folders:
        _run_folders[root] = OwnedFolder(spark, f"{root}/followgraph-{uuid4().hex}")
        _run_folders[root].remove_at_exit()
    return f"{_run_folders[root].path}/{purpose}-{uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that this thread saved inside the block. Use this in long-lived sessions.

    Results must be written or collected before the block ends.
    """
    folders: list[OwnedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


@dataclass(frozen=True)
class Saved:
    """A table in scratch space, with the metrics observed while writing it."""

    rows: DataFrame
    n_rows: int
    measures: dict[str, Any]
    folder: OwnedFolder

    def discard(self) -> None:
        """Delete the table's files. No pending query may depend on them."""
        self.folder.remove()


def compact_partitions(rows: DataFrame, at_most: int) -> DataFrame:
    """Repartition a small table of narrow rows to avoid writing one tiny file per shuffle partition.

    ``at_most`` is an upper bound on the row count.
    """
    n_files = 1 + at_most // _ROWS_PER_FILE
    return (
        rows.repartition(n_files)
        if _WORTH_GATHERING * n_files <= shuffle_partitions(rows.sparkSession)
        else rows
    )


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    if was_disabled := spark.conf.get(_FREE_SHUFFLES) != "true":
        spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_FREE_SHUFFLES, "false")


def _create_table_folder(spark: SparkSession) -> OwnedFolder:
    folder = OwnedFolder(spark, scratch_path(spark, "table"))
    _scope.get([]).append(folder)
    return folder


def _append(
    rows: DataFrame, folder: OwnedFolder, measures: dict[str, Column], **options: str
) -> dict[str, Any]:
    observation = Observation()
    metric_cols = [measure.alias(name) for name, measure in measures.items()]
    observed = rows.observe(observation, expr("count(*) AS n_rows"), *metric_cols)
    with _shuffle_cleanup(rows.sparkSession):
        observed.write.mode("append").options(**options).parquet(folder.path)
    return dict(observation.get)


def save(rows: DataFrame, **measures: Column) -> Saved:
    """Write ``rows`` to scratch space, computing the aggregates in ``measures`` during the write.

    Shuffle files are cleaned up immediately. By default, they would accumulate until the next garbage collection.
    """
    spark = rows.sparkSession
    folder = _create_table_folder(spark)
    metrics = _append(rows, folder, measures)
    return Saved(
        spark.read.schema(rows.schema).parquet(folder.path),
        metrics.pop("n_rows"),
        metrics,
        folder,
    )


def save_sequentially(dfs: Sequence[DataFrame]) -> Saved:
    """Save the union of large DataFrames with zstd, writing sequentially so only one has shuffle files on disk."""
    spark = dfs[0].sparkSession
    folder = _create_table_folder(spark)
    n_rows = sum(_append(df, folder, {}, compression="zstd")["n_rows"] for df in dfs)
    return Saved(
        spark.read.schema(dfs[0].schema).parquet(folder.path), n_rows, {}, folder
    )


def replace_saved(previous: Saved, rows: DataFrame, **measures: Column) -> Saved:
    """Save the next iteration's state, then discard the previous state."""
    saved = save(rows, **measures)
    previous.discard()
    return saved
