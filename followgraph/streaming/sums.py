"""Per-key running sums in the state store, together with the current batch's increments.

A streaming aggregation emits only its updated values. Unioning them with the batch's input rows lets a job compute
deltas without reading a table. Both steps partially aggregate before the shuffle, so hot keys do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_running_sums(stream: DataFrame, keys: list[str], **sums: str) -> DataFrame:
    """Union the stream with one row per updated key, holding a running sum for each ``name="column"``.

    Requires the update output mode.
    """
    running_sums = stream.groupBy(*keys).agg(
        *(F.sum(column).alias(name) for name, column in sums.items())
    )
    return running_sums.unionByName(stream, allowMissingColumns=True)


def aggregate_batch(batch: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate a batch from ``with_running_sums`` to one row per key, with both running and per-batch sums."""
    return batch.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in batch.columns if name not in keys)
    )
