"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorised across all buckets of a block.

Multikey quicksort orders suffixes by their first few bytes. It is slow on the long common prefixes of repeated
passages, so each group that is still tied is then sorted with a blind trie, which inspects only branching bytes.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from followgraph.llm.kernels.arrays import segment_ids, run_start_mask

KEY_BYTES = 8

_SHALLOW_BYTES = 16
_COMPARE_BATCH_BYTES = 1 << 20


def sort_key_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes at each position as a big-endian integer, preserving lexicographic order."""
    return np.ndarray(len(data) - KEY_BYTES + 1, ">u8", data, strides=(1,))


def common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of positions, capped at ``limit``.

    At least ``limit + 1`` bytes must be readable from each position.
    """
    windows = sliding_window_view(data, limit + 1)
    lengths = np.empty(len(left), np.int64)
    batch_size = 1 + _COMPARE_BATCH_BYTES // (limit + 1)
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        mismatches = windows[left[batch]] != windows[right[batch]]
        mismatches[:, limit] = True
        lengths[batch] = mismatches.argmax(axis=1)
    return lengths


class SuffixOrder:
    """Pre-bucketed ``suffixes`` of ``text``, sorted within each bucket by their first ``length`` bytes.

    Every suffix must have at least ``length`` bytes. ``order`` is the suffix array, and ``opens`` marks group starts:
    it is false in a slot whose suffix equals the previous one.
    """

    def __init__(
        self,
        text: bytes,
        suffixes: np.ndarray,
        is_bucket_start: np.ndarray,
        length: int,
    ):
        self.order = suffixes.copy()
        self.opens = np.append(is_bucket_start, True)
        self._data = np.frombuffer(text + bytes(KEY_BYTES), np.uint8)
        self._random = np.random.default_rng(0)
        shallow_depth = min(_SHALLOW_BYTES, length - length % KEY_BYTES)
        self._multikey_quicksort(shallow_depth)
        self._blind_trie_sort(shallow_depth, length)

    def repeated(self) -> np.ndarray:
        """Return the suffixes whose first ``length`` bytes match another suffix in the same bucket."""
        return self.order[self._tied(np.arange(len(self.order)))]

    def _tied(self, slots: np.ndarray) -> np.ndarray:
        return slots.compress(~(self.opens[slots] & self.opens[slots + 1]))

    def _pick(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each slot's group ID and the index into ``slots`` of that group's randomly chosen pivot."""
        starts = np.flatnonzero(self.opens[slots])
        sizes = np.diff(starts, append=len(slots))
        group_ids = segment_ids(sizes)
        return (
            group_ids,
            (starts + (self._random.random(len(sizes)) * sizes).astype(np.int64))[
                group_ids
            ],
        )

    def _split(self, slots: np.ndarray, partition_keys: np.ndarray) -> np.ndarray:
        """Split ``slots`` into one group per partition key, in key order, and return the permutation applied."""
        permutation = np.argsort(partition_keys, kind="stable")
        self.order[slots] = self.order[slots[permutation]]
        self.opens[slots] = run_start_mask(partition_keys[permutation])
        return permutation

    def _multikey_quicksort(self, max_depth: int) -> None:
        """Partition each group three ways around a pivot key. Only the equal partition advances to the next key."""
        keys = sort_key_view(self._data)
        depth = np.zeros(len(self.order), np.int64)
        slots = np.arange(len(self.order))
        while len(slots := self._tied(slots.compress(depth[slots] < max_depth))):
            group_ids, pivot = self._pick(slots)
            key = keys[self.order[slots] + depth[slots]].astype(np.uint64)
            pivot_key = key[pivot]
            permutation = self._split(
                slots, 3 * group_ids + (key >= pivot_key) + (key > pivot_key)
            )
            depth[slots] += KEY_BYTES * (key == pivot_key)[permutation]

    def _blind_trie_sort(self, offset: int, length: int) -> None:
        """Build each group's trie one root-to-leaf path at a time, arranging subtrees in traversal order.

        One comparison with the leaf gives the depth and byte at which a suffix diverges from the path, which is all
        that a blind trie node stores. Smaller bytes sort before the leaf, shallowest first, and larger bytes after it,
        deepest first. Suffixes on the same branch form a subtree, which gets its own path in the next iteration.
        """
        slots = np.arange(len(self.order))
        while len(slots := self._tied(slots)):
            group_ids, pivot = self._pick(slots)
            suffix = self.order[slots]
            leaf = suffix[pivot]
            depth = offset + common_prefix_lengths(
                self._data, suffix + offset, leaf + offset, length - offset
            )
            diverges = depth < length
            branch_byte = self._data[suffix + depth] * diverges
            rank = np.where(
                branch_byte > self._data[leaf + depth], 2 * length - depth, depth
            )
            permutation = self._split(
                slots, (group_ids * (2 * length + 1) + rank) << 8 | branch_byte
            )
            slots = slots.compress(diverges[permutation])
