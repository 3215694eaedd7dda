"""Split texts into pieces using minimizers (Roberts, Hayes, Hunt, Mount and Yorke, 2004).

A window is ``length`` bytes of one text, and its anchor (minimizer) is its fixed-size substring with the smallest hash.
Identical windows have the same anchor at the same offset. A piece is a run of consecutive windows that share an anchor.
"""

import numpy as np
import pyarrow as pa

from followgraph.llm.kernels.arrays import (
    sizes_to_offsets,
    chain,
    distinct,
    to_list_array,
    mix64,
    run_start_mask,
    to_struct_array,
)
from followgraph.llm.kernels.suffix_sorting import (
    KEY_BYTES,
    common_prefix_lengths,
    sort_key_view,
)
from followgraph.llm.kernels.words import byte_sizes

PIECES_TYPE = (
    "array<struct<key: bigint, start: int, n_windows: int, lead: int, times: int>>"
)
VALID_WINDOW_LENGTHS = range(KEY_BYTES, 1 << 16)

# Number of windows hashed per batch. Batching keeps the working set in the CPU cache regardless of text length.
_STRETCH = 1 << 16

# The low bits of each hash are replaced by its position, so a single minimum gives both the min and the argmin.
_POSITION_MASK = np.uint64((1 << 20) - 1)


def _find_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor position (leftmost on ties) and the hash at every position."""
    hashes = mix64(sort_key_view(data).astype(np.uint64))
    anchor_size = KEY_BYTES
    while 6 * anchor_size <= length:
        hashes = chain(hashes[:-anchor_size], hashes[anchor_size:])
        anchor_size = 2 * anchor_size
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    n_compared = 1
    while step := min(n_compared, length - anchor_size + 1 - n_compared):
        minima = np.minimum(minima[:-step], minima[step:])
        n_compared = n_compared + step
    return (minima & _POSITION_MASK).view(np.int64), hashes


def _find_anchor_runs(
    data: np.ndarray, n_bytes: int, boundaries: np.ndarray, length: int
) -> np.ndarray:
    """Find runs of windows sharing an anchor, split at ``boundaries``. Return three rows: start, anchor offset, hash."""
    run_batches = [np.empty((3, 0), np.int64)]
    for batch_start in range(0, n_bytes, _STRETCH):
        batch_stop = min(batch_start + _STRETCH, n_bytes)
        positions, hashes = _find_anchors(
            data[batch_start : batch_stop + length - 1], length
        )
        is_run_start = run_start_mask(positions)
        is_run_start[
            boundaries[slice(*np.searchsorted(boundaries, [batch_start, batch_stop]))]
            - batch_start
        ] = True
        starts = np.flatnonzero(is_run_start)
        run_batches.append(
            np.stack(
                [
                    batch_start + starts,
                    positions[starts] - starts,
                    hashes[positions[starts]].view(np.int64),
                ]
            )
        )
    return np.hstack(run_batches)


def pieces(length: int, texts: pa.Array) -> pa.Array:
    """Return each text's pieces, with the anchor's hash as ``key`` and its offset in the first window as ``lead``.

    Periodic text has a new anchor in every period, so consecutive identical pieces are run-length encoded, with the
    repeat count in ``times``.
    """
    offsets = sizes_to_offsets(byte_sizes(texts))
    data = np.frombuffer(
        b"".join([*texts.to_numpy(zero_copy_only=False), bytes(2 * length + 1)]),
        np.uint8,
    )
    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    start, anchor_offset, key = _find_anchor_runs(
        data, offsets[-1], distinct(np.append(offsets, start_limits)), length
    )
    n_windows = np.diff(start, append=offsets[-1])
    text_idx = np.searchsorted(offsets, start, "right") - 1
    anchor_runs = np.stack([start, anchor_offset, key, n_windows, text_idx])[
        :, start < start_limits[text_idx]
    ]

    candidate_idx = 1 + np.flatnonzero(
        (anchor_runs[1:, 1:] == anchor_runs[1:, :-1]).all(axis=0)
    )
    start, _, _, period, _ = anchor_runs[:, candidate_idx]
    duplicate_idx = candidate_idx[
        common_prefix_lengths(data, start - period, start, 2 * length)
        >= period + length - 1
    ]
    first_idx = np.delete(np.arange(anchor_runs.shape[1]), duplicate_idx)
    start, anchor_offset, key, n_windows, text_idx = anchor_runs[:, first_idx]
    repeat_counts = np.diff(first_idx, append=anchor_runs.shape[1])
    structs = to_struct_array(
        key=key,
        start=start - offsets[text_idx],
        n_windows=n_windows,
        lead=anchor_offset,
        times=repeat_counts,
    )
    return to_list_array(structs, np.bincount(text_idx, minlength=len(texts)))
