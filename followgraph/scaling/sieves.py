"""Prefilter a table during its scan, using a Bloom filter of a key set that is too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from followgraph.sources.scratch import save

_WORDS_PER_BLOCK = 32
BLOCK_BITS = 64 * _WORDS_PER_BLOCK

# The false positive rate is about 1 in 100 at BITS_PER_KEY, and 1 in 6 at MIN_BITS_PER_KEY.
BITS_PER_KEY = 12
MIN_BITS_PER_KEY = 4

_WORD_INDEX_SQL = f"(shiftright(_bits, 24) & {_WORDS_PER_BLOCK - 1})"
_BIT_MASK_SQL = f"({' | '.join(f'shiftleft(1L, shiftright(_bits, {shift}) & 63)' for shift in (0, 6, 12, 18))})"


class BloomFilter:
    """A blocked Bloom filter of integer or boolean ``keys``, stored as a table of at most ``n_blocks`` rows.

    Each key sets four bits in one word of one block, so a membership test is a single lookup in a broadcast table.
    """

    def __init__(self, keys: DataFrame, n_blocks: int):
        self._n_blocks = n_blocks
        # Shuffle the keys before aggregating: partially aggregated blocks would be nearly empty, and far larger.
        hashed = keys.selectExpr(*self._place(keys.columns)).repartition("_block")
        masks = hashed.selectExpr(
            "_block", f"{_WORD_INDEX_SQL} AS word", f"{_BIT_MASK_SQL} AS mask"
        )
        words_sql = ", ".join(
            f"bit_or(if(word = {word}, mask, 0L))" for word in range(_WORDS_PER_BLOCK)
        )
        self._blocks = save(
            masks.groupBy("_block").agg(F.expr(f"array({words_sql}) AS _words"))
        ).rows

    def _place(self, key: Sequence[str]) -> tuple[str, str]:
        hash_sql = f"xxhash64({', '.join(f'bigint({expr})' for expr in key)})"
        block_sql = (
            f"int(shiftrightunsigned({hash_sql}, 29) % {self._n_blocks}) AS _block"
        )
        return block_sql, f"int({hash_sql} & {(1 << 29) - 1}) AS _bits"

    def sift(self, df: DataFrame, *keys: Sequence[str]) -> DataFrame:
        """Keep the rows for which any of ``keys``, each a list of SQL expressions, matches the filter.

        False positives are possible. Rows with equal keys are either all kept or all dropped.
        """
        flagged = df.withColumn("_passes", lit(False))
        passes = f"_passes OR ifnull((_words[{_WORD_INDEX_SQL}] & {_BIT_MASK_SQL}) = {_BIT_MASK_SQL}, false) AS _passes"
        for key in keys:
            joined = flagged.selectExpr("*", *self._place(key)).join(
                broadcast(self._blocks), "_block", "left"
            )
            flagged = joined.selectExpr(*df.columns, passes)
        return flagged.filter("_passes").drop("_passes")
