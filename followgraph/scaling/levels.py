"""Compute totals for many thresholds in one pass, without replicating rows per threshold.

A row's level is the index of the first threshold that includes it. Each row is counted once, at that level,
and cumulative sums over the levels give the total for every threshold.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from followgraph.sources.tables import literal_table

MAX_THRESHOLDS = 4096


class Levels:
    """Distinct thresholds in ascending order. Each is an upper bound, exclusive unless ``inclusive`` is set."""

    def __init__(
        self,
        thresholds: Iterable[int | None],
        name: str = "cap",
        inclusive: bool = False,
    ):
        self.thresholds = sorted({value for value in thresholds if value is not None})
        if len(self.thresholds) > MAX_THRESHOLDS:
            raise ValueError(
                f"One run can compare at most {MAX_THRESHOLDS} thresholds."
            )
        self._name = name
        self._keeps = "<=" if inclusive else "<"

    def _search(self, expr: str, low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        left = self._search(expr, low, middle)
        right = self._search(expr, middle + 1, high)
        return f"if({expr} {self._keeps} {self.thresholds[middle]}L, {left}, {right})"

    def of(self, expr: str) -> Column:
        """Return the ``level`` of a SQL expression by binary search, or ``len(thresholds)`` if it is out of range."""
        return F.expr(self._search(expr, 0, len(self.thresholds))).alias("level")

    def accumulate(self, increments_df: DataFrame, **aggregates: Column) -> DataFrame:
        """Return one row per threshold, with cumulative aggregates of ``increments_df`` up to its level.

        ``increments_df`` must already be grouped by ``level``, so the number of thresholds bounds the window size.
        """
        schema = f"level int, {self._name} bigint"
        thresholds_df = literal_table(
            increments_df.sparkSession, enumerate(self.thresholds), schema
        )
        cumulative_window = Window.orderBy("level")
        totals = [
            aggregate.over(cumulative_window).alias(name)
            for name, aggregate in aggregates.items()
        ]
        cumulative_df = increments_df.unionByName(
            thresholds_df, allowMissingColumns=True
        ).select(self._name, *totals)
        return cumulative_df.filter(col(self._name).isNotNull())

    def totals(self, increments_df: DataFrame) -> DataFrame:
        """Return one row per threshold, with the cumulative sum of each metric column up to its ``level``."""
        metrics = [name for name in increments_df.columns if name != "level"]
        by_level = increments_df.groupBy("level").agg(
            *(F.sum(name).alias(name) for name in metrics)
        )
        return self.accumulate(
            by_level, **{name: F.sum(name) for name in metrics}
        ).fillna(0, metrics)


def collect_caps(candidates: DataFrame) -> list[int]:
    """Collect the distinct values of a manually maintained ``cap`` column. Raise if more than ``MAX_THRESHOLDS``."""
    caps = candidates.select("cap").dropna().distinct().limit(MAX_THRESHOLDS + 1)
    return Levels(row.cap for row in caps.collect()).thresholds
