"""Periodic run detection using Lyndon arrays (Bannai et al., "The 'Runs' Theorem", 2017).

Under one of the two alphabet orderings, some rotation of a run's period is the longest Lyndon word at each of its
positions in the run. The first phase of Baier's suffix sorting algorithm (2016) finds these words and groups equal ones.
"""

from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np

from followgraph.llm.kernels.arrays import (
    sizes_to_offsets,
    chain,
    mix64,
    segment_ids,
    concat_ranges,
    run_start_mask,
)

_INITIAL_COMPARE_LENGTH = 16


def compute_lyndon_groups(ranks: list[int]) -> tuple[list[int], list[int]]:
    """Return the length of the longest Lyndon word starting at each position, and a group ID shared by equal words.

    Positions are initially grouped by symbol rank, and members of a group share the same context. The highest pending
    group is final, and each member's context is appended to the one that ends just before it. Extended positions move
    to new groups directly above their old group, with more appends ranking higher. Each position is appended once.
    """
    n_positions = len(ranks)
    lengths = [1] * n_positions
    group_ids = list(ranks)
    previous = list(range(-1, n_positions))
    members: list[list[int]] = [[] for _ in range(max(ranks, default=-1) + 1)]
    for position, rank in enumerate(ranks):
        members[rank].append(position)
    stack = list(range(len(members)))
    higher_groups = defaultdict(deque)

    while stack:
        if higher := higher_groups.get(stack[-1]):
            stack.append(higher.popleft())
            continue
        group = stack.pop()
        append_counts = defaultdict(int)
        for position in members[group]:
            if group_ids[position] == group:
                parent = previous[position + lengths[position]] = previous[position]
                if parent >= 0:
                    lengths[parent] += lengths[position]
                    append_counts[parent] += 1
        members[group].clear()

        new_groups = defaultdict(list)
        for parent, count in append_counts.items():
            new_groups[count, group_ids[parent]].append(parent)
        for (_, old_group), parents in sorted(new_groups.items(), reverse=True):
            higher_groups[old_group].append(len(members))
            for parent in parents:
                group_ids[parent] = len(members)
            members.append(parents)
    return lengths, group_ids


def longest_common_extension(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the longest common prefix, in time proportional to that length."""
    n_matched, limit = 0, min(len(left), len(right))
    while n_matched < limit:
        stop = min(2 * n_matched + _INITIAL_COMPARE_LENGTH, limit)
        if (mismatches := left[n_matched:stop] != right[n_matched:stop]).any():
            return n_matched + int(mismatches.argmax())
        n_matched = stop
    return limit


def _find_repeated_roots(ranks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return ``(position, length)`` of the first word in each series of two or more equal longest Lyndon words."""
    lengths, groups = map(np.array, compute_lyndon_groups(ranks.tolist()))
    next_starts = np.arange(len(ranks)) + lengths
    is_root = np.append(groups, -1)[next_starts] == groups
    is_root[next_starts[is_root]] = False
    return zip(np.flatnonzero(is_root).tolist(), lengths[is_root].tolist())


def find_periodic_runs(
    symbols: np.ndarray, min_length: int, min_repeats: int
) -> list[tuple[int, int, int]]:
    """Find maximal runs of at least ``min_length`` symbols and ``min_repeats`` periods.

    Returns sorted ``(start, period, length)`` tuples. ``min_repeats`` must be at least 3, so that every rotation of the
    period occurs twice in a row. A Lyndon word is never a power of a shorter word, so its length is the smallest period.
    """
    ranks = np.unique_inverse(symbols).inverse_indices
    runs = set()
    for ranking in ranks, ranks.max() - ranks:
        for root, period in _find_repeated_roots(ranking):
            start = root - longest_common_extension(
                ranks[:root][::-1], ranks[: root + period][::-1]
            )
            stop = (
                root
                + period
                + longest_common_extension(ranks[root:], ranks[root + period :])
            )
            if stop - start >= max(min_length, min_repeats * period):
                runs.add((start, period, stop - start))
    return sorted(runs)


def find_repetitive_regions(
    symbols: np.ndarray, sizes: np.ndarray, window_size: int
) -> np.ndarray:
    """Return ``(start, stop)`` of maximal regions where every window of ``window_size`` symbols recurs in its sequence.

    Windows are compared by hash, and a collision can only extend a region.
    """
    hashes = chain(
        mix64(segment_ids(sizes).view(np.uint64) + 1), symbols.view(np.uint64)
    )
    hashed_length = 1
    while hashed_length < window_size:
        step = min(hashed_length, window_size - hashed_length)
        hashes = chain(hashes[:-step], hashes[step:])
        hashed_length = hashed_length + step
    starts = concat_ranges(
        sizes_to_offsets(sizes)[:-1], np.maximum(sizes - window_size + 1, 0)
    )
    starts = starts[np.argsort(hashes[starts])]
    is_group_start = run_start_mask(hashes[starts])
    is_repeated = np.zeros(len(symbols) + 1, bool)
    is_repeated[starts[~(is_group_start & np.roll(is_group_start, -1))]] = True
    return np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2) + [
        0,
        window_size - 1,
    ]
