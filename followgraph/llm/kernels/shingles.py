"""Word shingle sets: similarity sketches, rarest-shingle selection and exact overlap counts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from followgraph.llm.kernels.arrays import (
    sizes_to_offsets,
    chain,
    distinct,
    mix64,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from followgraph.llm.kernels.words import split_words

EMPTY_BIN = np.iinfo(np.uint64).max

_LOW_32_MASK = 0xFFFFFFFF
_VALUE_BITS = 48
_HASH_BATCH_SIZE = 1 << 15
_COLUMN_BATCH_SIZE = 1 << 12


class ShingleSets(NamedTuple):
    """The distinct shingles of each text in a block.

    ``members`` is sorted and packs the text index into the high 32 bits and the shingle ID into the low 32 bits.
    Shingle IDs are collision-free but local to the block, while ``hashes`` are comparable across blocks.
    """

    members: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray


def _factorize(codes: np.ndarray) -> tuple[np.ndarray, int]:
    uniques, inverse = np.unique_inverse(codes)
    return inverse, len(uniques)


def build_shingle_sets(texts: pa.Array, n_words: int) -> ShingleSets:
    """Build each text's set of ``n_words``-word shingles. A shorter text has one shingle, or none if it has no words."""
    words = split_words(texts)
    word_hashes = np.insert(words.hashes(), 0, 0)
    # Pad each text with word ID 0 so that short texts still fill a complete shingle.
    text_starts = sizes_to_offsets(words.sizes + n_words)
    padded = np.zeros(text_starts[-1], np.int64)
    padded[concat_ranges(text_starts[:-1], words.sizes)] = words.ids + 1
    n_shingles = np.minimum(words.sizes, np.maximum(words.sizes - n_words + 1, 1))
    starts = concat_ranges(text_starts[:-1], n_shingles)

    codes, n_codes = padded[starts], len(word_hashes)
    hashes = word_hashes[codes]
    for offset in range(1, n_words):
        if n_codes * len(word_hashes) >> 63:
            codes, n_codes = _factorize(codes)
        next_word_ids = padded[starts + offset]
        codes = codes * len(word_hashes) + next_word_ids
        n_codes = n_codes * len(word_hashes)
        hashes = chain(hashes, word_hashes[next_word_ids])

    codes, n_codes = _factorize(codes)
    hash_by_code = np.empty(n_codes, np.uint64)
    hash_by_code[codes] = hashes
    members = distinct(segment_ids(n_shingles) << 32 | codes)
    return ShingleSets(
        members,
        hash_by_code[members & _LOW_32_MASK],
        np.bincount(members >> 32, minlength=len(texts)),
    )


def compute_sketches(sets: ShingleSets, n_bins: int) -> np.ndarray:
    """Compute fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017), one row per set.

    Each round hashes every shingle to a bin and a value, and a bin keeps the minimum value from its earliest round.
    After ``n_bins`` rounds, each further round assigns all shingles to one bin in turn, so no bin stays empty. A set
    is finished once its bins are full, after about n + t log t hashes for n shingles and t bins. Two sketches match in
    a bin with probability equal to their Jaccard similarity, and the number of matching bins obeys Chernoff bounds.
    """
    sketch = np.full((len(sets.sizes), n_bins), EMPTY_BIN, np.uint64)
    unfilled = np.flatnonzero(sets.sizes)
    hashes = sets.hashes
    row_starts = segment_ids(sets.sizes) * n_bins
    rounds = np.arange(2 * n_bins, dtype=np.uint64)[:, None]
    while len(unfilled):
        # Later rounds never overwrite earlier ones, so rounds can be batched when few shingles remain.
        round_batch, rounds = np.split(rounds, [1 + _HASH_BATCH_SIZE // len(hashes)])
        round_hashes = mix64(hashes ^ mix64(round_batch + 1))
        bins = (round_hashes & _LOW_32_MASK) * n_bins >> 32
        bins[round_batch[:, 0] >= n_bins] = (
            round_batch[round_batch[:, 0] >= n_bins] - n_bins
        )
        values = round_hashes >> (64 - _VALUE_BITS) | round_batch << _VALUE_BITS
        np.minimum.at(
            sketch.ravel(), (row_starts + bins.view(np.int64)).ravel(), values.ravel()
        )
        has_empty_bin = sketch[unfilled].max(axis=1) == EMPTY_BIN
        is_active = np.repeat(has_empty_bin, sets.sizes[unfilled])
        hashes = hashes[is_active]
        row_starts = row_starts[is_active]
        unfilled = unfilled[has_empty_bin]
    return sketch


def compute_band_keys(sketch: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one hash per LSH band of each sketch."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for bins in np.hsplit(sketch, sketch.shape[1] // n_bands):
        keys = chain(keys, bins)
    return keys.view(np.int64)


def select_rarest_shingles(
    sets: ShingleSets, frequencies: np.ndarray, prefix_lengths: np.ndarray
) -> np.ndarray:
    """Return the hashes of each set's first ``prefix_lengths`` shingles, ordered by bucket frequency and then hash."""
    order = np.lexsort(
        (sets.hashes, frequencies[sets.hashes % len(frequencies)], sets.members >> 32)
    )
    return sets.hashes[
        order[concat_ranges(sizes_to_offsets(sets.sizes)[:-1], prefix_lengths)]
    ].view(np.int64)


def compute_overlaps(
    left: pa.Array, right: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact intersection and union sizes of the shingle sets for each pair of texts."""
    texts = pa.concat_arrays([left, right]).dictionary_encode()
    sets = build_shingle_sets(texts.dictionary, n_words)
    left_ids, right_ids = texts.indices.to_numpy().astype(np.int64).reshape(2, -1)
    sizes = sets.sizes[left_ids]
    probe_keys = (
        np.repeat(right_ids, sizes) << 32
        | sets.members[concat_ranges(sizes_to_offsets(sets.sizes)[left_ids], sizes)]
        & _LOW_32_MASK
    )
    is_shared = (
        sets.members.take(np.searchsorted(sets.members, probe_keys), mode="clip")
        == probe_keys
    )
    n_shared = segment_sums(is_shared.astype(np.int64), sizes)
    return n_shared, sizes + sets.sizes[right_ids] - n_shared


def compute_overlap_matrices(
    left: pa.Array, right: pa.Array, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return intersection and union size matrices for the cross product of ``left`` and ``right``.

    This is the all-pairs version of ``compute_overlaps``. It multiplies indicator matrices over the shared shingles.
    """
    sets = build_shingle_sets(pa.concat_arrays([left, right]), n_words)
    text_ids = sets.members >> 32
    codes = sets.members & _LOW_32_MASK
    is_shared = np.isin(
        codes, np.intersect1d(codes[text_ids < len(left)], codes[text_ids >= len(left)])
    )
    (columns, n_columns), text_ids = _factorize(codes[is_shared]), text_ids[is_shared]
    n_shared = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        indicators = np.zeros(
            (len(sets.sizes), min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        in_batch = (start <= columns) & (columns < start + _COLUMN_BATCH_SIZE)
        indicators[text_ids[in_batch], columns[in_batch] - start] = 1
        n_shared += (indicators[: len(left)] @ indicators[len(left) :].T).astype(
            np.int64
        )
    return n_shared, sets.sizes[: len(left), None] + sets.sizes[len(left) :] - n_shared
