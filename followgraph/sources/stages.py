"""Publish a job's result to a dedicated folder that any Spark reader can load."""

import logging
import re
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from followgraph.errors import IncompleteInputError
from followgraph.sources import files

_STARTED_MARKER = "_STARTED"
_DONE = re.compile(r"_DONE-(\d+)-(.+)")

log = logging.getLogger(__name__)


def _finished_key(spark: SparkSession, folder: str) -> str | None:
    """Return the key of the result in ``folder``, or None if it is missing or incomplete.

    The marker records the file count, because a move on an object store can fail partway through.
    """
    for marker in filter(
        None, map(_DONE.fullmatch, files.list_names(spark, folder, "_DONE-*"))
    ):
        if int(marker[1]) == files.count(spark, folder, "part-*"):
            return marker[2]
    return None


def require_finished(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` is a partially written stage."""
    if (
        files.exists(spark, f"{folder}/{_STARTED_MARKER}")
        and _finished_key(spark, folder) is None
    ):
        raise IncompleteInputError(f"{folder} was not written to its end.")


class Stage:
    """The subfolder ``name`` of a job's output. Supports only one writer at a time.

    Nothing is overwritten or deleted. Existing output is archived to ``_Earlier/<name>`` before a new result is
    written, and a complete archived result is restored when it is requested again.
    """

    def __init__(self, spark: SparkSession, output_dir: str, name: str):
        self.path = f"{output_dir}/{name}"
        self._spark = spark
        self._earlier = f"{output_dir}/_Earlier/{name}"

    def publish(
        self, key: str, build_df: Callable[[], DataFrame], file_format: str = "parquet"
    ) -> str:
        """Publish the result for ``key`` and return its folder. Call ``build_df`` only if no complete copy exists."""
        current_key = _finished_key(self._spark, self.path)
        if current_key == key:
            return self.path
        if files.exists(self._spark, self.path):
            files.move(
                self._spark,
                self.path,
                f"{self._earlier}/{uuid4().hex}-{current_key or 'unfinished'}",
            )
        for name in files.list_names(self._spark, self._earlier, f"*-{key}"):
            if _finished_key(self._spark, f"{self._earlier}/{name}") == key:
                files.move(self._spark, f"{self._earlier}/{name}", self.path)
                return self.path

        files.touch(self._spark, f"{self.path}/{_STARTED_MARKER}")
        build_df().write.save(self.path, file_format, mode="append")
        files.touch(
            self._spark,
            f"{self.path}/_DONE-{files.count(self._spark, self.path, 'part-*')}-{key}",
        )
        log.info("Wrote %s", self.path)
        return self.path
