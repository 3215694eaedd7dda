"""Count all frequent phrases exactly, by sorting the corpus's word suffixes in buckets of bounded size.

Suffixes are partitioned by their leading words, so all occurrences of a phrase land in one bucket, where the sort
counts them and prunes rare prefixes. To avoid skew, a hot word or phrase that would overflow a bucket is also
partitioned by the next word. This gives it partial counts, which are summed afterwards.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    length,
    lit,
    rand,
    spark_partition_id,
)

from followgraph import settings
from followgraph.llm.kernels.arrays import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
)
from followgraph.llm.kernels.multikey_counting import WeightedSuffixes, count_prefixes
from followgraph.llm.kernels.word_suffixes import (
    BucketRouting,
    WordSuffixes,
    join_words,
    iter_suffix_chunks,
)
from followgraph.llm.kernels.words import split_words
from followgraph.llm.support.columns import UNDETERMINED_LANG, utf8
from followgraph.llm.support.tasks import iter_blocks, broadcast_fields

_SUFFIX_BATCH_SCHEMA = "bucket int, lang binary, words binary, sizes array<byte>, weights array<int>, n_scattered array<byte>"
_PARTIAL_COUNT_SCHEMA = "lang binary, phrase binary, n_words bigint, count bigint"

_BYTES_PER_WORD = 6

# Maximum number of 64-bit cells in the hot-phrase bitmap. A false positive only spreads a rare phrase across buckets.
_MAX_CELLS = 1 << 21
_CELLS_PER_BUCKET = 64

# Hot phrases are detected by sampling texts, then words. These are the expected words per bucket after each stage.
_IN_SAMPLED_TEXTS, _IN_SAMPLED_WORDS = 4096, 128
_HOT_PHRASE_SAMPLE_COUNT = _IN_SAMPLED_WORDS // 4

# Longer texts are sampled at a higher rate, and always once they reach this fraction of a bucket, so that a hot phrase
# concentrated in a few texts is not missed.
_SURELY_SAMPLED = 1 / 8


@dataclass(frozen=True)
class PhraseCountConfig:
    """Settings for counting phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    Each sort handles about ``bucket_words`` suffixes. This bounds memory use and does not affect the result.
    """

    min_count: int = 100
    max_words: int = 5
    bucket_words: int = 300_000

    def __post_init__(self):
        if min(self.min_count, self.bucket_words) < 1 or not 1 <= self.max_words < 127:
            raise ValueError(
                "min_count and bucket_words must be positive, and max_words from 1 to 126."
            )


def _iter_suffix_blocks(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> Iterator[tuple[WordSuffixes, pa.Array]]:
    """Yield bounded blocks of suffixes from ``(text, lang, value)`` rows, each paired with its texts' values."""
    for batch in batches:
        for texts, langs, values in iter_blocks(batch.columns):
            for suffixes in iter_suffix_chunks(texts, langs, max_words):
                yield suffixes, values


def _sample_prefixes(
    max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(0)
    for suffixes, word_rates in _iter_suffix_blocks(batches, max_words):
        sizes = suffixes.sizes * (
            rng.random(len(suffixes.sizes)) < np.repeat(word_rates, suffixes.per_text)
        )
        sampled_hashes = [
            hashes[sizes > depth] for depth, hashes in enumerate(suffixes.hashes)
        ]
        yield pa.record_batch({"hash": np.concatenate(sampled_hashes).view(np.int64)})


def _plan_bucket_routing(texts: DataFrame, config: PhraseCountConfig) -> BucketRouting:
    """Flag hot phrases, which would fill at least a quarter of a bucket. Sampling affects only the partitioning."""
    n_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    n_buckets = 1 + n_bytes // (_BYTES_PER_WORD * config.bucket_words)
    n_cells = min(_CELLS_PER_BUCKET << n_buckets.bit_length(), _MAX_CELLS)

    length_rate = length("text") / (
        _SURELY_SAMPLED * _BYTES_PER_WORD * config.bucket_words
    )
    text_rate = least(
        greatest(length_rate, lit(_IN_SAMPLED_TEXTS / config.bucket_words)), lit(1)
    )
    sampled_texts = texts.filter(rand(0) < text_rate).withColumn(
        "rate", _IN_SAMPLED_WORDS / config.bucket_words / text_rate
    )
    prefix_counts = (
        sampled_texts.mapInArrow(
            partial(_sample_prefixes, config.max_words), "hash bigint"
        )
        .groupBy("hash")
        .count()
    )
    by_cell = prefix_counts.filter(col("count") >= _HOT_PHRASE_SAMPLE_COUNT).groupBy(
        expr(f"(hash >> 6) & {n_cells - 1} AS cell")
    )
    cell_bits = by_cell.agg(
        expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits")
    ).toArrow()
    hot_bitmap = np.zeros(n_cells, np.int64)
    hot_bitmap[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
    return BucketRouting(n_buckets, hot_bitmap.view(np.uint64))


def route_suffixes(docs: DataFrame, config: PhraseCountConfig) -> DataFrame:
    """Return the suffixes of all texts in batches, each tagged with its destination ``bucket``."""
    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED_LANG)).cast("binary")
    texts = docs.select(utf8().alias("text"), lang.alias("lang"))
    get_routing = broadcast_fields(
        docs.sparkSession, _plan_bucket_routing(texts, config)
    )

    def build_suffix_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffixes, partition_ids in _iter_suffix_blocks(batches, config.max_words):
            yield suffixes.parcels(get_routing(), salt=partition_ids[0].as_py())

    return texts.withColumn("origin", spark_partition_id()).mapInArrow(
        build_suffix_batches, _SUFFIX_BATCH_SCHEMA
    )


def _count_bucket_phrases(min_count: int, bucket: pa.Table) -> pa.Table:
    (bucket,) = bucket.sort_by("lang").combine_chunks().to_batches()
    words = split_words(bucket["words"], keep_case=True)
    suffixes = WeightedSuffixes(
        words.ids,
        *(bucket[name].flatten().to_numpy() for name in WeightedSuffixes._fields[1:]),
    )
    suffix_to_row = segment_ids(bucket["sizes"].value_lengths().to_numpy())
    lang_starts, lang_sizes = runs(
        bucket["lang"].dictionary_encode().indices.to_numpy()[suffix_to_row]
    )

    lang_totals = (
        lang_starts,
        np.zeros_like(lang_starts),
        np.add.reduceat(suffixes.weights, lang_starts, dtype=np.int64),
    )
    suffix_idx, n_words, counts = map(
        np.append, lang_totals, count_prefixes(suffixes, lang_sizes, min_count)
    )
    phrases = join_words(
        words,
        concat_ranges(sizes_to_offsets(suffixes.sizes)[suffix_idx], n_words),
        n_words,
    )
    langs = bucket["lang"].take(suffix_to_row[suffix_idx])
    return pa.table(
        {"lang": langs, "phrase": phrases, "n_words": n_words, "count": counts}
    )


def count_phrases(
    docs: DataFrame, config: PhraseCountConfig = PhraseCountConfig()
) -> DataFrame:
    """Return ``(lang, phrase, n_words, count)`` for every frequent word and phrase.

    A-Z are lowercased. Texts are split into segments at ``.,;:!?`` and line breaks, then into words at spaces and tabs.
    A phrase is a sequence of consecutive words in one segment, joined by spaces. Overlapping occurrences all count.
    The row for the empty phrase holds the language's total word count.

    A null ``lang`` becomes ``und``. Null and blank texts have no words, and very long texts are read in full.
    Duplicate rows are all counted, other columns are ignored, and empty input returns no rows.
    """
    n_partitions = settings.shuffle_partitions(docs.sparkSession)
    # Assign buckets round-robin, since hash partitioning would give some tasks twice as many as others.
    buckets = (
        route_suffixes(docs, config)
        .repartitionById(n_partitions, "bucket")
        .groupBy("bucket")
    )
    partial_counts = buckets.applyInArrow(
        lambda bucket: _count_bucket_phrases(config.min_count, bucket),
        _PARTIAL_COUNT_SCHEMA,
    )
    phrase_counts = partial_counts.groupBy("lang", "phrase", "n_words").agg(
        F.sum("count").alias("count")
    )
    frequent = phrase_counts.filter(f"count >= {config.min_count} OR n_words = 0")
    return frequent.withColumns(
        {name: col(name).cast("string") for name in ("lang", "phrase")}
    )
