"""Parity bitmaps of shingle sets, used to prune most dissimilar pairs (Sandes, Teodoro and Melo, 2020).

Each shingle flips one bit. Shared shingles cancel, so the Hamming distance between two bitmaps is a lower bound on the
size of the sets' symmetric difference. Widths are powers of two, and XOR-folding a bitmap gives its half-width bitmap.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from followgraph.llm.kernels.arrays import sizes_to_offsets, concat_ranges, runs
from followgraph.llm.kernels.shingles import ShingleSets
from followgraph.llm.kernels.words import byte_sizes

_BITS_PER_SHINGLE = 8
_INITIAL_FOLD_FACTOR = 8
_PAIR_BATCH_SIZE = 1 << 16


def build_parity_bitmaps(sets: ShingleSets) -> pa.Array:
    """Build a bitmap for each set, using one to two bytes per shingle and at least eight bytes."""
    n_bits = 1 << np.ceil(
        np.log2(np.maximum(_BITS_PER_SHINGLE * sets.sizes, 64))
    ).astype(np.int64)
    offsets = sizes_to_offsets(n_bits)
    bit_idx = np.repeat(offsets[:-1], sets.sizes) + (
        sets.hashes.view(np.int64) & np.repeat(n_bits - 1, sets.sizes)
    )
    packed = np.zeros(offsets[-1] // 8, np.uint8)
    np.bitwise_xor.at(packed, bit_idx >> 3, (1 << (bit_idx & 7)).astype(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(n_bits),
        [None, pa.py_buffer(offsets // 8), pa.py_buffer(packed)],
    )


def _group_by_width(bitmaps: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each width, yield the indices of its bitmaps and those bitmaps as rows of 64-bit words."""
    widths = byte_sizes(bitmaps)
    for width in np.unique(widths):
        indices = np.flatnonzero(widths == width)
        yield indices, np.frombuffer(
            b"".join(bitmaps.take(indices).to_pylist()), np.uint64
        ).reshape(len(indices), -1)


def _xor_fold(bitmaps: np.ndarray, width: int) -> np.ndarray:
    return np.bitwise_xor.reduce(bitmaps.reshape(len(bitmaps), -1, width), axis=1)


def _find_near_pairs(
    left: np.ndarray,
    right: np.ndarray,
    left_tolerance: np.ndarray,
    right_tolerance: np.ndarray,
) -> Iterator:
    """Yield row pairs whose Hamming distance is within their summed tolerances, with the distance divided by that sum."""
    width = min(left.shape[1], right.shape[1])
    left, right = _xor_fold(left, width), _xor_fold(right, width)
    coarse_left, coarse_right = (
        _xor_fold(side, max(width // _INITIAL_FOLD_FACTOR, 1)).T.copy()
        for side in (left, right)
    )
    batch_size = 1 + _PAIR_BATCH_SIZE // len(right)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        coarse_distances = np.zeros((len(left[batch]), len(right)), np.int32)
        for left_words, right_words in zip(coarse_left, coarse_right):
            coarse_distances += np.bitwise_count(left_words[batch, None] ^ right_words)
        left_idx, right_idx = np.divmod(
            np.flatnonzero(
                coarse_distances <= left_tolerance[batch, None] + right_tolerance
            ),
            len(right),
        )
        left_idx += start
        distances = np.bitwise_count(left[left_idx] ^ right[right_idx]).sum(axis=1) / (
            left_tolerance[left_idx] + right_tolerance[right_idx]
        )
        yield left_idx[distances <= 1], right_idx[distances <= 1], distances[
            distances <= 1
        ]


def find_top_candidate_pairs(
    left: pa.Table, right: pa.Table, min_percent: int, top_k: int
) -> Iterator[tuple]:
    """Yield at least the ``top_k`` closest candidate pairs with different labels for each left text.

    Each batch holds left row indices, right row indices and normalized distances, from 0 up to 1 at the threshold.
    For sets with Jaccard similarity s, the symmetric difference is (1 - s) / (1 + s) of their summed sizes. Adding 0.25
    prevents rounding from pruning a pair exactly at the threshold. Groups with very different bitmap widths are
    skipped, because their set sizes differ too much to match.
    """
    tolerances = [
        (side["size"].to_numpy() * (100 - min_percent) + 0.25) / (100 + min_percent)
        for side in (left, right)
    ]
    left_labels = left["label"].to_numpy()
    right_labels = right["label"].to_numpy()
    for left_rows, left_bitmaps in _group_by_width(left["body"]):
        for right_rows, right_bitmaps in _group_by_width(right["body"]):
            min_width, max_width = sorted(
                [left_bitmaps.shape[1], right_bitmaps.shape[1]]
            )
            if 200 * min_width < min_percent * max_width:
                continue
            for left_idx, right_idx, distances in _find_near_pairs(
                left_bitmaps,
                right_bitmaps,
                tolerances[0][left_rows],
                tolerances[1][right_rows],
            ):
                order = np.lexsort((distances, left_idx))
                order = order[
                    left_labels[left_rows[left_idx[order]]]
                    != right_labels[right_rows[right_idx[order]]]
                ]
                top_idx = order[concat_ranges(0, runs(left_idx[order])[1]) < top_k]
                yield left_rows[left_idx[top_idx]], right_rows[
                    right_idx[top_idx]
                ], distances[top_idx]
