"""Detect benchmark passages in the corpus using an FM-index of each shard of training text.

The benchmark is broadcast. If it is too large, it is broadcast in chunks and only the hits are materialized.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    ifnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from followgraph.llm.kernels.arrays import (
    sizes_to_offsets,
    chain,
    distinct,
    to_list_array,
    segment_ids,
    concat_ranges,
    to_struct_array,
)
from followgraph.llm.kernels.fm_index import FMIndex
from followgraph.llm.kernels.words import NOT_ALPHANUMERIC, TokenizedTexts, split_words
from followgraph.llm.support.columns import (
    digest,
    evaluate_once,
    pack_columns,
    unpack_columns,
    utf8,
)
from followgraph.llm.support.lookups import LookupTable, settle
from followgraph.llm.support.spans import remove_spans
from followgraph.llm.support.tasks import BLOCK_BYTES, map_blocks, broadcast_fields

_SPANS_TYPE = "array<struct<start: int, stop: int, first_word: int, n_words: int>>"
_MATCH_SCHEMA = f"n_words bigint, item_ids array<string>, spans {_SPANS_TYPE}"

# Document terminator in a shard's index. Word symbols are numbered above it.
_END_OF_TEXT = 1

# Suffix length for prefiltering. Phrases whose suffix is absent from a shard are skipped, so they add almost no cost.
_SUFFIX_WORDS = 4


@dataclass(frozen=True)
class ContaminationConfig:
    """Contamination thresholds, plus two size limits that bound memory use without affecting results.

    Each index covers ``shard_bytes`` of whole documents. A benchmark larger than ``portion_bytes`` is broadcast in
    chunks of about that size, with one pass over the corpus per chunk.
    """

    window: int = 13
    min_percent: int = 5
    shard_bytes: int = BLOCK_BYTES
    portion_bytes: int = 16 << 20


class _PhraseIndex(NamedTuple):
    """The n-grams of benchmark items, stored as ranges of word ids and sorted by suffix hash."""

    vocabulary: pa.Array
    ids: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    items: np.ndarray
    endings: np.ndarray
    item_ids: pa.Array


def _iter_suffix_hashes(words: TokenizedTexts) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each suffix length n with the hash of the n-gram ending at each word."""
    hashes = word_hashes = words.hashes()[words.ids]
    for length in range(1, _SUFFIX_WORDS + 1):
        yield length, hashes
        hashes = chain(np.roll(hashes, 1), word_hashes)


def _build_phrase_index(items: pa.Table, window_size: int) -> _PhraseIndex:
    words = split_words(items["text"].combine_chunks(), NOT_ALPHANUMERIC)
    sizes = np.minimum(words.sizes, window_size)
    n_windows = np.where(sizes > 0, words.sizes - sizes + 1, 0)
    starts = concat_ranges(sizes_to_offsets(words.sizes)[:-1], n_windows)
    item_idx = segment_ids(n_windows)
    sizes, suffix_hashes = sizes[item_idx], np.empty(len(starts), np.uint64)
    for length, hashes in _iter_suffix_hashes(words):
        suffix_hashes = np.where(
            sizes >= length, hashes[starts + sizes - 1], suffix_hashes
        )
    order = np.argsort(suffix_hashes)
    int32_arrays = (
        values.astype(np.int32)
        for values in (words.ids, starts[order], sizes[order], item_idx[order])
    )
    return _PhraseIndex(
        words.vocabulary,
        *int32_arrays,
        suffix_hashes[order],
        items["item_id"].combine_chunks(),
    )


def _prefilter_phrases(phrases: _PhraseIndex, words: TokenizedTexts) -> _PhraseIndex:
    """Keep the phrases whose suffix occurs in the shard, or all of them if searching is cheaper than hashing the shard."""
    if len(phrases.starts) < len(words.ids) // _SUFFIX_WORDS:
        return phrases
    min_length = phrases.sizes.min(initial=_SUFFIX_WORDS)
    shard_hashes = distinct(
        np.concatenate(
            [
                hashes
                for length, hashes in _iter_suffix_hashes(words)
                if length >= min_length
            ]
        )
    )
    lo, hi = (
        np.searchsorted(phrases.endings, shard_hashes, side)
        for side in ("left", "right")
    )
    candidate_idx = concat_ranges(lo, hi - lo)
    phrase_fields = ("starts", "sizes", "items", "endings")
    return phrases._replace(
        **{name: getattr(phrases, name)[candidate_idx] for name in phrase_fields}
    )


def _merge_hit_spans(
    words: TokenizedTexts,
    text_offsets: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> pa.Array:
    """Merge overlapping and adjacent index ranges into maximal spans of matched words for each text."""
    n_positions = text_offsets[-1] + 1
    coverage = np.cumsum(
        np.bincount(starts, minlength=n_positions)
        - np.bincount(starts + sizes, minlength=n_positions)
    )
    span_starts, span_stops = (
        np.flatnonzero(np.diff(coverage > 0, prepend=False)).reshape(-1, 2).T
    )
    text_idx = np.searchsorted(text_offsets, span_starts, "right") - 1
    spans = to_struct_array(
        start=words.byte_starts[span_starts - text_idx] - words.text_starts[text_idx],
        stop=words.byte_stops[span_stops - text_idx - 1] - words.text_starts[text_idx],
        first_word=span_starts - text_offsets[text_idx],
        n_words=span_stops - span_starts,
    )
    return to_list_array(spans, np.bincount(text_idx, minlength=len(words.sizes)))


def _collect_item_ids(
    text_phrases: np.ndarray, phrase_items: np.ndarray, item_ids: pa.Array, n_texts: int
) -> pa.Array:
    """Return each text's item ids by joining sorted (text, phrase) and (phrase, item) pairs, each packed into 64 bits."""
    phrase_idx = text_phrases & 0xFFFFFFFF
    lo, hi = np.searchsorted(phrase_items >> 32, [phrase_idx, phrase_idx + 1])
    item_idx = phrase_items[concat_ranges(lo, hi - lo)] & 0xFFFFFFFF
    text_items = distinct(np.repeat(text_phrases >> 32, hi - lo) << 32 | item_idx)
    return to_list_array(
        item_ids.take(text_items & 0xFFFFFFFF),
        np.bincount(text_items >> 32, minlength=n_texts),
    )


def _search_shard(
    phrases: _PhraseIndex, texts: pa.Array, prev_spans: pa.Array
) -> pa.Array:
    words = split_words(texts, NOT_ALPHANUMERIC)
    index = FMIndex(
        np.insert(
            words.ids + _END_OF_TEXT + 1,
            sizes_to_offsets(words.sizes)[1:],
            _END_OF_TEXT,
        )
    )
    phrases = _prefilter_phrases(phrases, words)
    text_offsets = sizes_to_offsets(words.sizes + 1)
    symbols = (
        pc.add(pc.index_in(phrases.vocabulary, words.vocabulary), _END_OF_TEXT + 1)
        .fill_null(-1)
        .to_numpy()
    )
    first_rows, n_rows = index.search(
        symbols[phrases.ids], phrases.starts, phrases.sizes
    )

    # Identical phrases match the same index rows, so deduplicate them across items and locate each only once.
    matched = np.flatnonzero(n_rows)
    _, first_idx, phrase_idx, _ = np.unique_all(
        first_rows[matched] << 32 | phrases.sizes[matched]
    )
    unique_matches = matched[first_idx]
    starts = index.locate(
        concat_ranges(first_rows[unique_matches], n_rows[unique_matches])
    )
    hit_phrase_idx = segment_ids(n_rows[unique_matches])
    text_phrases = distinct(
        (np.searchsorted(text_offsets, starts, "right") - 1) << 32 | hit_phrase_idx
    )
    item_ids = _collect_item_ids(
        text_phrases,
        distinct(phrase_idx << 32 | phrases.items[matched]),
        phrases.item_ids,
        len(texts),
    )

    flat_prev_spans = prev_spans.flatten()
    prev_offsets = np.repeat(text_offsets[:-1], prev_spans.value_lengths().to_numpy())
    starts = np.append(
        starts, prev_offsets + flat_prev_spans.field("first_word").to_numpy()
    )
    sizes = np.append(
        phrases.sizes[unique_matches][hit_phrase_idx],
        flat_prev_spans.field("n_words").to_numpy(),
    )
    return to_struct_array(
        n_words=words.sizes,
        item_ids=item_ids,
        spans=_merge_hit_spans(words, text_offsets, starts, sizes),
    )


def _search_corpus(
    packed_docs: DataFrame, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Scan the corpus once and merge the hits for ``items`` into the existing ``spans`` and ``item_ids``."""
    get_phrases = broadcast_fields(
        packed_docs.sparkSession, _build_phrase_index(items.toArrow(), config.window)
    )

    def find_hits(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _search_shard(get_phrases(), texts, spans)

    result = map_blocks(
        find_hits,
        _MATCH_SCHEMA,
        utf8("row.text"),
        col("spans"),
        block_bytes=config.shard_bytes,
    )
    with_hits = packed_docs.select(
        "row", col("item_ids").alias("earlier_ids"), evaluate_once(result)
    )
    return with_hits.withColumn(
        "item_ids", sort_array(array_union("earlier_ids", "item_ids"))
    ).drop("earlier_ids")


def _empty_hit_columns() -> dict[str, Column]:
    return {
        "item_ids": array().cast("array<string>"),
        "spans": array().cast(_SPANS_TYPE),
    }


def _search_benchmark_chunks(
    docs: DataFrame, chunks: list[DataFrame], config: ContaminationConfig
) -> DataFrame:
    """Return packed documents with ``spans`` and ``item_ids``, scanning once per chunk without materializing text."""
    join_key = concat(
        digest(utf8("row.text")), utf8(col("row.doc_id").cast("string"))
    ).alias("address")
    packed_docs = pack_columns(docs.select("doc_id", "text"), **_empty_hit_columns())
    chunk_hits = []
    for items in chunks:
        grouped_hits = (
            _search_corpus(packed_docs, items, config)
            .filter("size(spans) > 0")
            .groupBy(join_key, "item_ids", "spans")
        )
        chunk_hits.append(settle(grouped_hits.count()).rows)
    agg_exprs = (
        flatten(collect_list(name)).alias(name) for name in _empty_hit_columns()
    )
    hits = (
        reduce(DataFrame.union, chunk_hits)
        .groupBy("address")
        .agg(*agg_exprs, F.max("count").alias("uses"))
    )
    hit_lookup = LookupTable(
        hits, "address", 4 * octet_length(to_json(struct("item_ids", "spans")))
    )
    with_hits = hit_lookup.onto(pack_columns(docs).select("row", join_key), "left")
    return with_hits.withColumns(
        {
            name: coalesce(name, default)
            for name, default in _empty_hit_columns().items()
        }
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    item_id = ifnull(col("item_id").cast("string"), lit(""))
    items = benchmark.select(item_id.alias("item_id"), utf8().alias("text")).distinct()
    n_bytes = items.agg(F.sum(F.length("text") + octet_length("item_id"))).first()[0]
    n_chunks = ceil((n_bytes or 1) / config.portion_bytes)

    chunk_id = pmod(xxhash64("item_id", "text"), lit(n_chunks))
    *leading_chunks, last_chunk = (items.filter(chunk_id == i) for i in range(n_chunks))
    with_hits = _search_corpus(
        (
            _search_benchmark_chunks(docs, leading_chunks, config)
            if leading_chunks
            else pack_columns(docs, **_empty_hit_columns())
        ),
        last_chunk,
        config,
    )
    with_counts = with_hits.withColumn(
        "n_hit", expr("aggregate(spans.n_words, 0L, (total, more) -> total + more)")
    )
    return with_counts.withColumn(
        "contaminated",
        expr(f"n_hit > 0 AND 100 * n_hit >= {config.min_percent} * n_words"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Annotate each document with its overlap with the ``(item_id, text)`` rows of a benchmark.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A phrase is ``window``
    consecutive words of an item, or all words of a shorter item. The added columns are:

    - ``n_words``: the number of words in the document.
    - ``n_hit``: the number of words covered by any phrase match.
    - ``item_ids``: the sorted ids of the matching items.
    - ``spans``: the merged match spans, in bytes and words.
    - ``clean_text``: the text with those spans removed.
    - ``contaminated``: whether there are matches and they cover at least ``min_percent`` of the words.

    Null and empty texts have no words in either input. Benchmark items are deduplicated, and a null item id is treated
    as the empty string. A very long text gets its own shard. Duplicate documents are preserved, empty input returns no
    rows, and existing columns with the same names are overwritten.
    """
    clean_text = when(
        col("row.text").isNotNull(),
        remove_spans(utf8("row.text"), col("spans")).cast("string"),
    )
    result_cols = "n_words", "n_hit", "item_ids", "spans", "contaminated"
    return unpack_columns(
        _compute_contamination(docs, benchmark, config),
        *result_cols,
        clean_text=clean_text,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the documents that ``find_contamination`` flags as contaminated and return the rest unchanged."""
    return unpack_columns(
        _compute_contamination(docs, benchmark, config).filter("NOT contaminated")
    )
