"""Exact substring deduplication: use suffix sorting to remove every long passage that occurs more than once.

A corpus-wide suffix array would shuffle eight times the corpus size. Instead, suffixes are bucketed by the anchor of
their first window, which identical windows share. A unique anchor cannot be part of a repeat, so most text is never
shuffled. Each remaining anchor goes to one task, where deep-shallow sorting makes identical windows adjacent. Hashes
are used only for partitioning: removal is decided by comparing bytes, or the digests of whole texts and pieces.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    countDistinct,
    expr,
    first,
    ifnull,
    inline,
    size,
    sort_array,
    struct,
)

from followgraph.llm.kernels import anchors
from followgraph.llm.kernels.arrays import (
    sizes_to_offsets,
    to_list_array,
    segment_ids,
    concat_ranges,
    run_start_mask,
    to_struct_array,
)
from followgraph.llm.kernels.suffix_sorting import SuffixOrder
from followgraph.llm.support.columns import digest, pack_columns, unpack_columns, utf8
from followgraph.llm.support.distinct_texts import (
    get_distinct_texts,
    join_first_document,
)
from followgraph.llm.support.lookups import LookupTable, settle
from followgraph.llm.support.spans import merge_spans, remove_spans
from followgraph.llm.support.tasks import map_blocks
from followgraph.sources.scratch import Saved

_SPANS = "array<struct<start: int, stop: int>>"
_PIECE_ENTRY_BYTES = 48
_SORTED_BYTES = 1 << 19
_NARROWING = 6


def _find_repeated_spans(
    length: int, joined: pa.Array, sizes: pa.Array, leads: pa.Array
) -> pa.Array:
    """Return the span of each piece covered by repeated windows. Each row holds the distinct pieces of one anchor.

    All windows of a piece overlap at its anchor, so they form a single span. It is empty unless ``start < stop``.
    """
    n_pieces = sizes.value_lengths().to_numpy()
    sizes = sizes.flatten().to_numpy()
    n_windows = sizes - length + 1
    piece_offsets = sizes_to_offsets(sizes)
    piece_idx = segment_ids(n_windows)
    window_idx = concat_ranges(0, n_windows)
    suffixes = piece_offsets[piece_idx] + window_idx
    buckets = (segment_ids(n_pieces) * length + leads.flatten().to_numpy())[
        piece_idx
    ] - window_idx
    bucket_order = np.argsort(buckets, kind="stable")
    text = b"".join(joined.to_numpy(zero_copy_only=False))
    is_repeated = np.zeros(len(text), bool)
    is_repeated[
        SuffixOrder(
            text, suffixes[bucket_order], run_start_mask(buckets[bucket_order]), length
        ).repeated()
    ] = True

    repeat_mask = is_repeated[suffixes]
    first_windows = sizes_to_offsets(n_windows)[:-1]
    start = np.minimum.reduceat(
        np.where(repeat_mask, window_idx, length), first_windows
    )
    return to_list_array(
        to_struct_array(
            start=start,
            stop=np.maximum.reduceat(
                (window_idx + length) * repeat_mask, first_windows
            ),
        ),
        n_pieces,
    )


def _find_shared_pieces(texts: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """Return ``(text_no, key, start, lead, bytes)`` for the pieces whose anchor occurs more than once."""
    pieces = texts.select("text_no", inline("features")).drop("times")
    shared_keys = LookupTable(
        pieces.groupBy("key").agg(count("*").alias("uses")).filter("uses > 1"), "key"
    )
    piece_list = collect_list(struct("start", "n_windows", "lead", "key"))
    candidates = (
        shared_keys.onto(pieces)
        .groupBy("text_no")
        .agg(sort_array(piece_list).alias("pieces"))
    )
    with_doc_ids = candidates.join(
        texts.select("text_no", "digest", "first_id"), "text_no"
    )
    with_text = join_first_document(
        with_doc_ids, docs.select("doc_id", "text"), _PIECE_ENTRY_BYTES * size("pieces")
    )
    shared_keys.discard()
    exploded = with_text.select(
        "text_no", "pieces", utf8("row.text").alias("text")
    ).select("*", inline("pieces"))
    piece_bytes = f"substring(text, start + 1, n_windows + {length - 1}) AS bytes"
    return exploded.selectExpr("text_no", "key", "start", "lead", piece_bytes)


def _split_by_anchor_offset(pieces: DataFrame, length: int, width: int) -> DataFrame:
    """Split pieces by the anchor's offset in their windows, into bins of ``width`` offsets with finer-grained keys.

    The windows in a bin share all but ``width - 1`` of their bytes, and the shared bytes are hashed into the key.
    """
    last_lead = f"(lead - length(bytes) + {length})"
    offset_bins = pieces.selectExpr(
        "*",
        f"explode(sequence({last_lead} - {last_lead} % {width}, lead, {width})) AS least",
    )
    return offset_bins.withColumn(
        "first", expr(f"least(lead, least + {width - 1})")
    ).selectExpr(
        "text_no",
        f"xxhash64(key, least, substring(bytes, lead - least + 1, {length - width + 1})) AS key",
        "start + lead - first AS start",
        "first AS lead",
        f"substring(bytes, lead - first + 1, first - greatest({last_lead}, least) + {length}) AS bytes",
    )


def _split_skewed_keys(
    pieces: DataFrame, length: int, max_group: int
) -> tuple[DataFrame, list[Saved]]:
    """Split keys until none has more than ``max_group`` distinct pieces. At width 1, each key has only one."""
    unskewed_parts, tables, width = [], [], length
    while True:
        tables.append(settle(pieces.withColumn("digest", digest("bytes"))))
        counts = (
            tables[-1]
            .rows.groupBy("key")
            .agg(count("*").alias("uses"), countDistinct("digest").alias("n"))
        )
        skewed_keys = LookupTable(counts.filter(col("n") > max_group).drop("n"), "key")
        if not skewed_keys.n_rows or width == 1:
            return (
                reduce(DataFrame.unionByName, [*unskewed_parts, tables[-1].rows]),
                tables,
            )
        unskewed_parts.append(skewed_keys.onto(tables[-1].rows, "left_anti"))
        width = max(1, width // _NARROWING)
        pieces = _split_by_anchor_offset(
            skewed_keys.onto(tables[-1].rows, "left_semi"), length, width
        )


def _repeated_spans(pieces: DataFrame, length: int) -> DataFrame:
    """Return repeated spans as ``(text_no, start, stop)``. Identical pieces are deduplicated before sorting."""
    text = first("bytes").cast("string").alias("text")
    distinct_pieces = pieces.groupBy("key", "lead", "digest").agg(
        text, count("*").alias("uses")
    )
    groups = distinct_pieces.groupBy("key").agg(
        collect_list(struct("digest", "uses", "lead", "text")).alias("group")
    )
    spans_col = map_blocks(
        partial(_find_repeated_spans, length),
        _SPANS,
        expr("CAST(array_join(group.text, '') AS binary)"),
        col("size"),
        col("group.lead"),
        block_bytes=_SORTED_BYTES,
    )
    with_sizes = groups.selectExpr(
        "group",
        "group.digest",
        "group.uses",
        "transform(group.text, t -> octet_length(t)) size",
    )
    with_spans = with_sizes.withColumn("part", spans_col).select(
        inline(arrays_zip("digest", "uses", "size", "part"))
    )
    piece_spans = with_spans.selectExpr(
        "digest",
        "uses",
        "IF(uses > 1, 0, part.start) AS first",
        "IF(uses > 1, size, part.stop) AS beyond",
    )
    occurrences = LookupTable(piece_spans.filter("first < beyond"), "digest").onto(
        pieces.select("digest", "text_no", "start")
    )
    return occurrences.selectExpr(
        "text_no", "start + first AS start", "start + beyond AS stop"
    )


def _find_trivial_repeat_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return the spans that need no comparison: pieces of duplicate texts, and self-repeating pieces."""
    pieces = texts.select("text_no", "copies", inline("features")).filter(
        "copies > 1 OR times > 1"
    )
    return pieces.selectExpr(
        "text_no", "start", f"start + times * n_windows + {length - 1} AS stop"
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, max_group: int = 1024
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs at another position.

    Occurrences may be in the same document and may overlap, but never cross document boundaries. All occurrences are
    identified in the original input and removed. Adds ``n_bytes``, ``n_removed``, the maximal removed ``spans``, and
    the remaining ``kept_bytes``, which is binary because a span may split a multi-byte character. ``max_group`` limits
    the number of pieces sorted together and does not affect the result.

    Null is treated as empty text. Duplicate rows count as repeats of each other and are all returned. Very long texts
    are searched in full, piece by piece. Empty input returns no rows, and conflicting columns are overwritten.
    """
    if min_bytes not in anchors.VALID_WINDOW_LENGTHS:
        raise ValueError(
            f"min_bytes must be in {anchors.VALID_WINDOW_LENGTHS}, not {min_bytes}"
        )
    texts = get_distinct_texts(
        docs,
        map_blocks(partial(anchors.pieces, min_bytes), anchors.PIECES_TYPE, utf8()),
    )
    pieces, piece_tables = _split_skewed_keys(
        _find_shared_pieces(texts.rows, docs, min_bytes), min_bytes, max_group
    )
    spans = merge_spans(
        _repeated_spans(pieces, min_bytes).union(
            _find_trivial_repeat_spans(texts.rows, min_bytes)
        ),
        "text_no",
    )
    spans_by_digest = spans.join(texts.rows, "text_no").selectExpr(
        "digest", "spans", "copies AS uses"
    )
    span_lookup = LookupTable(
        spans_by_digest, "digest", _PIECE_ENTRY_BYTES * size("spans")
    )
    for temp_table in texts, *piece_tables:
        temp_table.discard()

    rows = pack_columns(docs, digest=digest(utf8()), doc_id=col("doc_id"))
    return unpack_columns(
        span_lookup.onto(rows, "left").withColumn(
            "spans", ifnull("spans", array().cast(_SPANS))
        ),
        n_bytes=F.length(utf8("row.text")).cast("bigint"),
        n_removed=expr(
            "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)"
        ),
        spans=col("spans"),
        kept_bytes=remove_spans(utf8("row.text"), col("spans")),
    )
