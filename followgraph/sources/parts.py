"""Restart-safe, multi-part outputs that never overwrite, rename or delete files.

Each write goes to a new subfolder ``attempt-<number>-<key>`` and is committed by a ``_SUCCESS`` marker. A partially
written subfolder is never read, even on object stores without atomic renames.
"""

import logging
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from followgraph.sources import files

SUCCESS_MARKER = "_SUCCESS"
_PART_NAME = re.compile(r"attempt-(\d{8})-(.+)")

Writer = Callable[[str], None]

log = logging.getLogger(__name__)


def fingerprint(*columns: Column | str) -> Column:
    """Return an aggregate that hashes a multiset of rows regardless of order, for use as a part key."""
    hash_sum = F.sum(xxhash64(*columns).cast("decimal(38,0)"))
    return F.hex(xxhash64(hash_sum))


class Part(NamedTuple):
    """A single write attempt in an output folder."""

    attempt: int
    key: str
    path: str


class Parts:
    """A folder of parts. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def started(self, key: str = "*") -> list[Part]:
        """Return all parts, complete or not, newest first, optionally filtered by ``key``."""
        names = files.list_names(self._spark, self._folder, f"attempt-????????-{key}")
        matches = filter(None, map(_PART_NAME.fullmatch, names))
        return sorted(
            (
                Part(int(match[1]), match[2], f"{self._folder}/{match[0]}")
                for match in matches
            ),
            reverse=True,
        )

    def is_finished(self, part: Part) -> bool:
        """Return whether a part was fully written."""
        return files.exists(self._spark, f"{part.path}/{SUCCESS_MARKER}")

    def finished(self, key: str = "*") -> Iterator[Part]:
        """Return the complete parts, newest first."""
        return filter(self.is_finished, self.started(key))

    def latest(self) -> Part | None:
        """Return the newest complete part, if any."""
        return next(self.finished(), None)

    def add(self, key: str, writer: Writer) -> Part:
        """Call ``writer`` with the path of a new part, then mark the part complete."""
        attempt = 1 + files.count(self._spark, self._folder, "attempt-*")
        part = Part(attempt, key, f"{self._folder}/attempt-{attempt:08d}-{key}")
        writer(part.path)
        files.touch(self._spark, f"{part.path}/{SUCCESS_MARKER}")
        log.info("Wrote %s", part.path)
        return part
