"""Sparse, L2-normalised hashed character n-gram features, and linear SVM training on them."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from followgraph.llm.kernels.arrays import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    runs,
    segment_sums,
)
from followgraph.llm.kernels.words import NOT_ALPHANUMERIC, iter_text_slices

FEATURE_BITS = 16
N_FEATURES = 1 << FEATURE_BITS

_MAX_NGRAM_LENGTH = 4
_GAP, _END = 0, 1
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 1 << 18

_TOLERANCE = 0.01


class SparseRows(NamedTuple):
    """A CSR-style sparse matrix that stores its non-zero entries row by row."""

    features: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        entries = concat_ranges(sizes_to_offsets(self.sizes)[rows], self.sizes[rows])
        return SparseRows(
            self.features[entries], self.values[entries], self.sizes[rows]
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(self.values * weights[self.features], self.sizes)


def _encode_char(character: str) -> int:
    """Return the lowercase code point of a Unicode letter or mark, or the word separator for any other character."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _GAP
    )


def _encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded symbols and the text index of each symbol.

    Words are delimited by a single separator on each side, and each text is followed by an end marker.
    """
    decoded = [
        f" {data.decode(errors='replace')}  "
        for data in texts.to_numpy(zero_copy_only=False)
    ]
    codes = np.frombuffer("".join(decoded).encode("utf-32-le"), np.int32)
    sizes = np.array([*map(len, decoded)])
    lookup = np.zeros(codes.max() + 1, np.uint32)
    distinct_codes = np.flatnonzero(np.bincount(codes))
    lookup[distinct_codes] = [_encode_char(chr(code)) for code in distinct_codes]
    symbols = lookup[codes]
    symbols[sizes_to_offsets(sizes)[1:] - 1] = _END
    keep_mask = (symbols != _GAP) | (np.roll(symbols, 1) != _GAP)
    return (
        symbols[keep_mask],
        segment_ids(sizes).astype(np.uint32 if len(texts) <= N_FEATURES else np.uint64)[
            keep_mask
        ],
    )


def _compute_ngram_keys(texts: pa.Array) -> np.ndarray:
    """Return one key per n-gram, with the text index in the high bits and the feature index in the low bits."""
    symbols, text_ids = _encode_texts(texts)
    is_letter = symbols > _END
    high_bits = text_ids << FEATURE_BITS
    hashes = np.zeros_like(symbols)
    is_ngram = is_letter
    keys = []
    for offset in range(_MAX_NGRAM_LENGTH):
        if offset:
            is_ngram = (
                is_ngram | np.roll(is_letter, -1)
                if offset == 1
                else is_ngram & np.roll(is_letter, 1 - offset)
            )
        hashes = (
            (hashes ^ hashes >> 15) + np.roll(symbols, -offset) + 1
        ) * _HASH_MULTIPLIER
        keys.append((high_bits | hashes >> (32 - FEATURE_BITS)).compress(is_ngram))
    return np.concatenate(keys)


def _count_ngram_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts. A single-text block may be huge, so it is read in chunks."""
    if len(texts) == 1:
        text = texts[0].as_py()
        chunks = (
            pa.array([text[span]])
            for span in iter_text_slices(text, NOT_ALPHANUMERIC, _SLICE_BYTES)
        )
        counts = sum(
            np.bincount(_compute_ngram_keys(chunk), minlength=N_FEATURES)
            for chunk in chunks
        )
        return np.flatnonzero(counts), counts[counts > 0]
    keys = _compute_ngram_keys(texts)
    keys.sort()
    run_starts, counts = runs(keys)
    return keys[run_starts].astype(np.int64), counts


def letter_grams(texts: pa.Array) -> SparseRows:
    """Vectorise each full text as the square roots of the relative frequencies of its character 1- to 4-grams.

    N-grams stay within a word and its two separators. The square root gives each vector unit L2 norm and keeps a
    repeated line from dominating.
    """
    keys, counts = _count_ngram_keys(texts)
    rows, features = np.divmod(keys, N_FEATURES)
    sizes = np.bincount(rows, minlength=len(texts))
    return SparseRows(
        features, np.sqrt(counts / np.repeat(segment_sums(counts, sizes), sizes)), sizes
    )


def fit_linear_svm(
    rows: SparseRows, is_positive: np.ndarray, cost: float, seed: int
) -> np.ndarray:
    """Return the weights that minimise half their squared L2 norm plus ``cost`` times the total squared hinge loss.

    Runs full epochs of dual coordinate descent (Hsieh et al., 2008) until the dual variables converge, which is
    guaranteed because the dual is strongly convex. Class weights are balanced.
    """
    signs = np.where(is_positive, 1.0, -1.0)
    offsets = sizes_to_offsets(rows.sizes)[1:-1]
    vectors = list(
        zip(
            np.split(rows.features, offsets),
            np.split(rows.values * np.repeat(signs, rows.sizes), offsets),
        )
    )
    diagonal_shift = (
        np.where(is_positive, is_positive.mean(), 1 - is_positive.mean()) / cost
    )
    hessian_diagonal = segment_sums(np.square(rows.values), rows.sizes) + diagonal_shift
    weights = np.zeros(N_FEATURES)
    dual_coefs = np.zeros(len(signs))
    rng = np.random.default_rng(seed)
    max_gradient = np.inf
    while max_gradient > _TOLERANCE:
        max_gradient = 0.0
        for row in rng.permutation(len(signs)):
            features, values = vectors[row]
            gradient = (
                weights[features] @ values - 1 + diagonal_shift[row] * dual_coefs[row]
            )
            if step := max(-gradient / hessian_diagonal[row], -dual_coefs[row]):
                dual_coefs[row] += step
                weights[features] += step * values
                max_gradient = max(max_gradient, abs(gradient))
    return weights
