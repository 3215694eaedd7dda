"""Hidden Markov model with the scaled forward-backward algorithm (Rabiner, 1989), vectorised across sequences."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from followgraph.llm.kernels.arrays import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)

_FIRST_STAY = 0.9
_PRIOR_MOVES = 0.1

# At least the last _STEPPED symbols of a sequence (its tail) are processed one time step at a time.
# Everything before the tail is processed in segments of _STRETCH symbols.
_STEPPED, _STRETCH = 1024, 128

# With this many active sequences, a vectorised time step is cheaper than processing their symbols in segments.
_WORTH_A_STEP = 32

# A product of this many probabilities cannot underflow, so the recursions are rescaled only that often.
_STEPS_PER_SCALING = 8

# Batch size for accumulating emission counts, chosen so that a batch of posteriors fits in the CPU cache.
_CACHED_SYMBOLS = 1 << 13


class _PackedSequences:
    """Sequences packed in time-major order, longest first, so the active sequences at each step form a prefix."""

    def __init__(self, symbols: np.ndarray, sizes: np.ndarray):
        self.longest_first = np.argsort(-sizes, kind="stable")
        n_active = len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        offsets = sizes_to_offsets(n_active)
        sorted_sizes = sizes[self.longest_first[: np.count_nonzero(sizes)]]
        self.symbols = np.empty(len(symbols), np.int64)
        self.symbols[
            offsets[concat_ranges(0, sizes)]
            + np.repeat(np.argsort(self.longest_first), sizes)
        ] = symbols
        self.steps = [slice(*bounds) for bounds in pairwise(offsets.tolist())]
        self.lasts = offsets[sorted_sizes - 1] + np.arange(len(sorted_sizes))


class _ChainedSegments(NamedTuple):
    """Segments of long sequences with their entry and exit state probabilities, plus all sequence tails (``ends``).

    ``expected`` holds the state probabilities at the start of each tail, and ``logs`` the log10 likelihood up to there.
    """

    stretched: np.ndarray
    sequence_of: np.ndarray
    crossings: np.ndarray
    entering: np.ndarray
    leaving: np.ndarray
    ends: _PackedSequences
    expected: np.ndarray
    logs: np.ndarray


class Counts(NamedTuple):
    """Expected initial, transition and emission counts per state, and the total log10 likelihood of the sequences."""

    of_states: np.ndarray
    log10_likelihood: float


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _sum_by_symbol(
    posteriors: np.ndarray, symbols: np.ndarray, n_symbols: int
) -> np.ndarray:
    """Sum each state's posteriors by symbol. Viewing state pairs as complex numbers sums two states at once."""
    packed = posteriors if posteriors.shape[1] % 2 else posteriors.view(np.complex128)
    totals = np.zeros((packed.shape[1], n_symbols), packed.dtype)
    for start in range(0, len(packed), _CACHED_SYMBOLS):
        batch = slice(start, start + _CACHED_SYMBOLS)
        for total, column in zip(totals, packed[batch].T):
            np.add.at(total, symbols[batch], column)
    return totals.T.copy().view(np.float64).T


class HiddenMarkov(NamedTuple):
    """An HMM defined by its initial state, transition and emission probabilities."""

    initial: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def around(cls, unigram: np.ndarray, n_states: int, seed: int) -> "HiddenMarkov":
        """Initialise a model with high self-transition probabilities and randomly perturbed unigram emissions."""
        noise = np.random.default_rng(seed).lognormal(0, 1, (n_states, len(unigram)))
        transition = _FIRST_STAY * np.eye(n_states) + (1 - _FIRST_STAY) / n_states
        return cls(
            np.full(n_states, 1 / n_states), transition, _normalise(unigram * noise)
        )

    def _forward(
        self, packed: _PackedSequences, priors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return scaled forward and emission probabilities per symbol, and log10 likelihoods, longest sequence first."""
        emissions = np.ascontiguousarray(self.emission.T).take(packed.symbols, axis=0)
        log_probs = np.zeros(len(priors))
        alpha = np.empty_like(emissions)
        ones = np.ones_like(self.transition)

        def rescale(rows: slice | np.ndarray) -> None:
            scales = alpha[rows] @ ones
            alpha[rows] /= scales
            emissions[rows] /= scales
            log_probs[: len(scales)] += np.log10(scales[:, 0])

        for t, step in enumerate(packed.steps, 1):
            alpha_t = np.multiply(
                emissions[step], priors[: step.stop - step.start], out=alpha[step]
            )
            if not t % _STEPS_PER_SCALING:
                rescale(step)
            priors = alpha_t.dot(self.transition)
        rescale(packed.lasts)
        return alpha, emissions, log_probs

    def _crossings(self, segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's scaled transfer matrix and log10 scale, via a forward pass from every state at once."""
        n_states = len(self.initial)
        emission_by_symbol = np.ascontiguousarray(self.emission.T)
        transfers = np.repeat(np.eye(n_states)[:, None], len(segments), 1)
        log_scales = np.zeros(len(segments))
        for t, symbols in enumerate(segments.T, 1):
            transfers *= emission_by_symbol.take(symbols, axis=0)
            transfers = (
                transfers.reshape(-1, n_states)
                .dot(self.transition)
                .reshape(transfers.shape)
            )
            if not t % _STEPS_PER_SCALING:
                scales = transfers.sum(axis=0) @ np.ones_like(self.transition)
                transfers *= 1 / scales
                log_scales += np.log10(scales[:, 0])
        return transfers.swapaxes(0, 1).copy(), log_scales

    def _chained(self, symbols: np.ndarray, sizes: np.ndarray) -> _ChainedSegments:
        """Split long sequences into segments and chain their transfer matrices.

        Processing the segments as a batch avoids stepping through a single long sequence one symbol at a time.
        """
        min_tail_length = np.sort(sizes)[:-_WORTH_A_STEP].max(initial=_STEPPED)
        n_segments = np.maximum(sizes - min_tail_length, 0) // _STRETCH
        positions = concat_ranges(sizes_to_offsets(sizes)[:-1], _STRETCH * n_segments)
        transfers, log_scales = self._crossings(
            symbols[positions].reshape(-1, _STRETCH)
        )
        priors = np.tile(self.initial, (len(sizes), 1))
        entry_probs = np.empty(transfers.shape[:2])
        for segment, sequence in enumerate(segment_ids(n_segments).tolist()):
            entry_probs[segment] = prior = priors[sequence]
            weights = prior.dot(transfers[segment])
            np.divide(weights, np.add.reduce(weights), out=prior)
        weights = np.einsum("si,sij->sj", entry_probs, transfers)
        exit_probs = _normalise(weights)
        log_probs = segment_sums(log_scales + np.log10(weights.sum(axis=1)), n_segments)
        tails = _PackedSequences(
            np.delete(symbols, positions), sizes - _STRETCH * n_segments
        )
        return _ChainedSegments(
            symbols[positions],
            segment_ids(n_segments),
            transfers,
            entry_probs,
            exit_probs,
            tails,
            priors,
            log_probs,
        )

    def log10_likelihoods(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        chained = self._chained(symbols, sizes)
        order = chained.ends.longest_first
        chained.logs[order] += self._forward(chained.ends, chained.expected[order])[-1]
        return chained.logs

    def _backward(
        self, packed: _PackedSequences, priors: np.ndarray, messages: np.ndarray
    ) -> tuple[Counts, np.ndarray]:
        """Return expected transition and emission counts, and the backward messages at the first time step.

        ``messages`` holds the backward messages from the symbols that follow these sequences.
        """
        state_probs, emissions, log_probs = self._forward(packed, priors)
        transition_sums = np.zeros_like(self.transition)
        transposed = np.ascontiguousarray(self.transition.T)
        for step in reversed(packed.steps):
            active_probs = state_probs[step][: len(messages)]
            beta = messages.dot(transposed)
            transition_sums += active_probs.T.dot(messages)
            active_probs *= beta
            messages = emissions[step]
            messages[: len(beta)] *= beta
        emission_counts = _sum_by_symbol(
            state_probs, packed.symbols, self.emission.shape[1]
        )
        return (
            Counts(
                np.column_stack([transition_sums * self.transition, emission_counts]),
                log_probs.sum(),
            ),
            messages.copy(),
        )

    def expected_counts(self, symbols: np.ndarray, sizes: np.ndarray) -> Counts:
        """Run the Baum-Welch E-step over complete sequences, all of which must be non-empty."""
        chained = self._chained(symbols, sizes)
        order = chained.ends.longest_first
        messages = np.empty_like(chained.expected)
        tail_counts, messages[order] = self._backward(
            chained.ends, chained.expected[order], messages[:0]
        )

        exit_messages = np.empty_like(chained.leaving)
        for segment, sequence in reversed(
            list(enumerate(chained.sequence_of.tolist()))
        ):
            message = messages[sequence]
            exit_messages[segment] = scaled = message / chained.leaving[segment].dot(
                message
            )
            chained.crossings[segment].dot(scaled, out=message)
        segments = _PackedSequences(
            chained.stretched, np.full(len(exit_messages), _STRETCH)
        )
        segment_counts, _ = self._backward(segments, chained.entering, exit_messages)

        initial_counts = _normalise(self.initial * messages).sum(axis=0)
        state_counts = np.column_stack(
            [initial_counts, tail_counts.of_states + segment_counts.of_states]
        )
        return Counts(
            state_counts, tail_counts.log10_likelihood + segment_counts.log10_likelihood
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, prior_emissions: np.ndarray
    ) -> "HiddenMarkov":
        """Run the Baum-Welch M-step, adding pseudo-counts to keep every probability positive."""
        initial_counts, transition_counts, emission_counts = np.hsplit(
            counts, [1, 1 + len(counts)]
        )
        smoothed = (
            initial_counts.ravel() + _PRIOR_MOVES,
            transition_counts + _PRIOR_MOVES,
            emission_counts + prior_emissions,
        )
        return cls(*map(_normalise, smoothed))
