"""Deterministic sampling by ``doc_id``, reproducible across task retries and changes in partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_UNIFORM_BITS = 52


def uniform(seed: int) -> Column:
    """Hash each ``doc_id`` to a uniform value in the open interval (0, 1)."""
    return (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _UNIFORM_BITS) + 0.5
    ) / (1 << _UNIFORM_BITS)


def sample_doc_ids(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct, non-null ``doc_id`` values."""
    ids = df.select("doc_id").dropna().distinct()
    # Prefilter so that the final top-k stays small regardless of the number of input partitions.
    candidates = ids.filter(uniform(seed) * ids.count() < 2 * max_rows + 100)
    return candidates.orderBy(uniform(seed), "doc_id").limit(max_rows)
