"""Hash-based pseudorandom values that are deterministic across task retries and row orderings."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def random_sort_key(seed: int, *cols: Column | str) -> Column:
    """Return a 64-bit hash for pseudorandom ordering. With a single id column, distinct ids never collide."""
    return xxhash64(lit(seed), *cols)


def uniform(seed: int, *cols: Column | str) -> Column:
    """Return a uniform value in [0, 1) that depends only on the seed and the column values."""
    return shiftrightunsigned(
        random_sort_key(seed, *cols), 64 - _MANTISSA_BITS
    ) / float(1 << _MANTISSA_BITS)
