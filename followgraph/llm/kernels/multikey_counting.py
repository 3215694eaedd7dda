"""Frequent prefix counting over word sequences using multikey three-way quicksort (Bentley and Sedgewick, 1997).

The suffixes that equal the pivot at a given depth are the occurrences of one phrase, so the size of that partition is
the phrase's count. Partitions too small to contain a frequent phrase are pruned without being sorted.
"""

from typing import NamedTuple

import numpy as np

from followgraph.llm.kernels.arrays import sizes_to_offsets

_END_OF_SUFFIX = -1


class WeightedSuffixes(NamedTuple):
    """Concatenated short sequences of word ``ids``, each weighted by its number of occurrences.

    Prefixes of up to ``n_scattered`` words also start suffixes in other groups, so their counts here are partial.
    """

    ids: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray
    n_scattered: np.ndarray


class PrefixCounts(NamedTuple):
    """Phrase counts, with each phrase identified by the first ``n_words`` words of a representative suffix."""

    suffix: np.ndarray
    n_words: np.ndarray
    count: np.ndarray


def count_prefixes(
    suffixes: WeightedSuffixes, group_sizes: np.ndarray, min_count: int
) -> PrefixCounts:
    """Count prefixes per group of consecutive suffixes, keeping counts of at least ``min_count`` and all partial counts.

    Only pointers are reordered. The sort is breadth-first: each iteration splits all active partitions on their pivots.
    """
    ids = np.insert(
        suffixes.ids.astype(np.int32),
        sizes_to_offsets(suffixes.sizes)[1:],
        _END_OF_SUFFIX,
    )
    starts = sizes_to_offsets(suffixes.sizes + 1)[:-1]
    position_weights = np.repeat(suffixes.weights, suffixes.sizes + 1)
    partial_mask = np.zeros(len(ids), bool)
    for depth in range(suffixes.n_scattered.max()):
        partial_mask[starts[suffixes.n_scattered > depth] + depth] = True

    # Each pointer indexes the word used as the key for its partition's next split.
    pointers = starts
    sizes = group_sizes
    depths = np.zeros_like(group_sizes)
    rng, results = np.random.default_rng(0), []
    while len(sizes):
        offsets = sizes_to_offsets(sizes)[:-1]
        keys = ids[pointers]
        weights = position_weights[pointers]
        is_partial = partial_mask[pointers]
        pivot_candidates = pointers[offsets + rng.integers(sizes, size=(3, len(sizes)))]
        pivots = np.choose(ids[pivot_candidates].argsort(axis=0)[1], pivot_candidates)
        pivot_keys = np.repeat(ids[pivots], sizes)
        partitions = []
        for in_partition, step in (
            (keys < pivot_keys, 0),
            (keys == pivot_keys, 1),
            (keys > pivot_keys, 0),
        ):
            counts = np.add.reduceat(weights * in_partition, offsets, dtype=np.int64)
            is_active = (counts >= min_count) | np.logical_or.reduceat(
                is_partial & in_partition, offsets
            )
            if step:
                is_active &= ids[pivots] != _END_OF_SUFFIX
                results.append(
                    (pivots[is_active], depths[is_active] + 1, counts[is_active])
                )
            selected = np.flatnonzero(in_partition & np.repeat(is_active, sizes))
            partition_sizes = np.diff(
                np.searchsorted(selected, offsets[is_active]), append=len(selected)
            )
            partitions.append(
                (pointers[selected] + step, partition_sizes, depths[is_active] + step)
            )
        pointers, sizes, depths = map(np.concatenate, zip(*partitions))
    positions, n_words, counts = map(np.concatenate, zip(*results))
    return PrefixCounts(
        np.searchsorted(starts, positions, "right") - 1, n_words, counts
    )
