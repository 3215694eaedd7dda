"""An FM-index (Ferragina and Manzini, 2000) over one shard, with vectorized batch search."""

import numpy as np

from followgraph.llm.kernels.arrays import run_start_mask


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = np.cumulative_sum(
            np.bitwise_count(self._words), dtype=np.int64, include_initial=True
        )
        self.n_zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        low_bits_mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & low_bits_mask
        )


class _WaveletTree:
    """A wavelet tree in wavelet matrix layout: one bit vector per level, with all 0-branches first.

    Symbols are partitioned from the least significant bit up, so the leaves are sorted. Descending from position i
    along symbol c therefore ends at the number of smaller symbols plus the rank of c before i.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(_RankBitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map each position to the leaf level along its symbol, which defaults to the one stored at that position."""
        for bit, level in enumerate(self._levels):
            is_set = (
                level.at(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            n_ones = level.rank(positions)
            positions = np.where(is_set, level.n_zeros + n_ones, positions - n_ones)
        return positions


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied."""
    n, rank = len(symbols), symbols.astype(np.int64)
    suffix_array = np.arange(n)
    tied = np.arange(n)
    prefix_length = 1
    while len(tied):
        suffixes = suffix_array[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + prefix_length, mode="clip")
        order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffixes[order]
        is_run_start = run_start_mask(keys[order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        prefix_length *= 2
    return suffix_array


class FMIndex:
    """The Burrows-Wheeler transform of positive ``symbols``, with a suffix array sampled every ``sample_step`` symbols."""

    def __init__(self, symbols: np.ndarray, sample_step: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = _build_suffix_array(text)
        is_sampled = suffix_array % sample_step == 0
        self._n_rows = len(text)
        self._transform = _WaveletTree(text[suffix_array - 1])
        self._is_sampled = _RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching row and the number of matching rows for each phrase, using backward search.

        Each phrase is a range of ``symbols``. A negative value represents a symbol that does not occur in the text.
        """
        bounds = np.repeat([[0], [self._n_rows]], len(starts), axis=1)
        remaining = sizes.copy()
        active = np.flatnonzero(sizes)
        while len(active):
            remaining[active] -= 1
            symbol = symbols[starts[active] + remaining[active]]
            bounds[:, active] = self._transform.descend(bounds[:, active], symbol) * (
                symbol > 0
            )
            active = active[
                (bounds[0, active] < bounds[1, active]) & (remaining[active] > 0)
            ]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row by following the LF mapping back to a sampled suffix."""
        positions = np.empty_like(rows)
        pending_idx = np.arange(len(rows))
        n_steps = 0
        while len(rows):
            is_sampled = self._is_sampled.at(rows)
            positions[pending_idx[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + n_steps
            )
            rows = self._transform.descend(rows[~is_sampled])
            pending_idx = pending_idx[~is_sampled]
            n_steps = n_steps + 1
        return positions
