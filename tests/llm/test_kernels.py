"""Test the NumPy kernels against brute-force implementations, without Spark."""

from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from followgraph.llm.kernels import anchors, hidden_markov
from followgraph.llm.kernels.fm_index import FMIndex
from followgraph.llm.kernels.hidden_markov import HiddenMarkov
from followgraph.llm.kernels.shingles import (
    EMPTY_BIN,
    compute_band_keys,
    compute_overlap_matrices,
    compute_overlaps,
    build_shingle_sets,
    compute_sketches,
)
from followgraph.llm.kernels.suffix_sorting import SuffixOrder
from followgraph.llm.kernels.words import NOT_ALPHANUMERIC, split_words
from followgraph.llm.near_duplicates import SimilarityConfig
from tests.llm import brute_force
from tests.llm.made_up import binary, generate_text

fast_settings = settings(max_examples=60, deadline=None, database=None)
short_texts = st.text("ab A\n", max_size=30)
repetitive_bytes = st.sampled_from(
    [b"\x00", b"\xff", b"ab", b"a" * 20, b"0123456789" * 3]
)


@fast_settings
@given(
    st.lists(
        st.text(st.characters(codec="utf-8", max_codepoint=0x2100), max_size=20),
        min_size=1,
        max_size=5,
    )
)
def test_split_words_matches_regex_tokenizer(texts):
    words = split_words(binary(texts), NOT_ALPHANUMERIC)
    expected = [brute_force.normalized_words(text) for text in texts]
    assert words.sizes.tolist() == [len(tokens) for tokens in expected]
    assert [word.decode() for word in words.spellings()[words.ids]] == sum(expected, [])


@fast_settings
@given(
    st.lists(st.integers(1, 5), max_size=150),
    st.lists(st.integers(1, 5), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(text, phrase):
    index = FMIndex(np.array(text, np.int64), sample_step=5)
    query = np.array([symbol if symbol in text else -1 for symbol in phrase])
    (first_row,), (n_rows,) = index.search(
        query, np.array([0]), np.array([len(phrase)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(first_row, first_row + n_rows))) == expected


@fast_settings
@given(st.lists(repetitive_bytes, max_size=40), st.integers(8, 70))
def test_deep_shallow_sort_orders_suffixes_and_marks_group_boundaries(parts, length):
    text = b"".join(parts) + bytes(length)
    suffixes = np.arange(len(text) - length + 1)
    result = SuffixOrder(text, suffixes, suffixes == 0, length)
    ordered = [text[start : start + length] for start in result.order]
    assert sorted(result.order) == suffixes.tolist() and ordered == sorted(ordered)
    assert result.opens[1:-1].tolist() == [
        left != right for left, right in pairwise(ordered)
    ]


@pytest.mark.parametrize("length", [8, 50, 200])
def test_pieces_cover_each_window_once_and_route_duplicates_consistently(length):
    texts = binary(
        [
            "",
            generate_text(1, 12_000),
            "x",
            "ab " * 500,
            generate_text(2, 3) + generate_text(1, 12_000),
            "a" * length,
            "a" * 900,
        ]
    )
    routes = {}
    for text, pieces in zip(
        texts.to_pylist(), anchors.pieces(length, texts).to_pylist()
    ):
        starts = []
        for piece in pieces:
            for offset in range(piece["n_windows"] * piece["times"]):
                starts.append(start := piece["start"] + offset)
                route = piece["key"], piece["lead"] - offset % piece["n_windows"]
                assert routes.setdefault(text[start : start + length], route) == route
        assert starts == list(range(len(text) - length + 1))


@fast_settings
@given(
    st.lists(st.tuples(short_texts, short_texts), min_size=1, max_size=4),
    st.sampled_from([1, 2, 5, 40]),
)
def test_overlaps_are_exact(pairs, size):
    intersection_sizes, union_sizes = compute_overlaps(*map(binary, zip(*pairs)), size)
    sets = [
        (brute_force.shingles(left, size), brute_force.shingles(right, size))
        for left, right in pairs
    ]
    assert list(zip(intersection_sizes, union_sizes)) == [
        (len(left & right), len(left | right)) for left, right in sets
    ]
    matrices = np.dstack(
        compute_overlap_matrices(*map(binary, zip(*pairs)), size)
    ).tolist()
    assert matrices == [
        [[len(left & right), len(left | right)] for _, right in sets]
        for left, _ in sets
    ]
    assert compute_overlap_matrices(binary([]), binary(pairs[0]), size)[0].shape == (
        0,
        2,
    )


@pytest.mark.parametrize("n_united", [5, 100, 3000])
def test_sketches_are_dense_and_accurate_and_lsh_finds_pairs_at_threshold(n_united):
    config, texts = SimilarityConfig(), []
    for pair in range(100):
        tokens = [f"{pair}-{i}" for i in range(n_united)]
        texts += " ".join(tokens), " ".join(tokens[: n_united * 4 // 5])
    sketch = compute_sketches(
        build_shingle_sets(binary(texts), 1), config.n_bands * config.band_bins
    )
    estimates = (sketch[::2] == sketch[1::2]).mean(axis=1)
    keys = compute_band_keys(sketch, config.n_bands)
    assert (sketch != EMPTY_BIN).all()
    assert (
        abs(estimates.mean() - 0.8) < 0.01
        and estimates.std() < 1.2 * (0.8 * 0.2 / sketch.shape[1]) ** 0.5
    )
    assert (keys[::2] == keys[1::2]).any(axis=1).all() and not (
        keys[2::2] == keys[:-2:2]
    ).any()


def test_sketches_are_independent_of_batching():
    texts = ["one", "", generate_text(1, 9), generate_text(2, 900)]
    batched = compute_sketches(build_shingle_sets(binary(texts), 2), 64)
    assert (
        batched
        == np.vstack(
            [
                compute_sketches(build_shingle_sets(binary([text]), 2), 64)
                for text in texts
            ]
        )
    ).all()


def _enumerate_state_paths(model, sequence):
    for states in product(range(len(model.initial)), repeat=len(sequence)):
        transition_prob = np.prod(
            [model.transition[state_pair] for state_pair in pairwise(states)]
        )
        yield states, model.initial[states[0]] * transition_prob * model.emission[
            states, sequence
        ].prod()


def test_forward_backward_matches_path_enumeration():
    rng = np.random.default_rng(0)
    sequences = [[2], [0, 1, 3, 3, 2], [1, 1], [3, 0]]
    model = HiddenMarkov(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3)
    )
    counts, likelihoods = np.zeros((3, 1 + 3 + 4)), []
    for sequence in sequences:
        likelihoods.append(
            sum(weight for _, weight in _enumerate_state_paths(model, sequence))
        )
        for states, weight in _enumerate_state_paths(model, sequence):
            transitions = [
                (state, 1 + next_state) for state, next_state in pairwise(states)
            ]
            for cell in (
                (states[0], 0),
                *transitions,
                *((state, 4 + symbol) for state, symbol in zip(states, sequence)),
            ):
                counts[cell] += weight / likelihoods[-1]
    batch = np.concatenate(sequences), np.array(
        [len(sequence) for sequence in sequences]
    )
    assert model.log10_likelihoods(*batch) == pytest.approx(np.log10(likelihoods))
    assert model.expected_counts(*batch) == (
        pytest.approx(counts),
        pytest.approx(np.log10(likelihoods).sum()),
    )


def test_chunked_likelihoods_match_path_enumeration(monkeypatch):
    monkeypatch.setattr(hidden_markov, "_STEPPED", 1)
    monkeypatch.setattr(hidden_markov, "_STRETCH", 2)
    model = HiddenMarkov.around(np.full(4, 0.25), n_states=3, seed=0)
    sizes = np.array([3, 7, 1, 6, 2])
    sequences = [np.random.default_rng(size).integers(0, 4, size) for size in sizes]
    likelihoods = [
        sum(weight for _, weight in _enumerate_state_paths(model, sequence))
        for sequence in sequences
    ]
    assert model.log10_likelihoods(np.concatenate(sequences), sizes) == pytest.approx(
        np.log10(likelihoods), rel=1e-12
    )


def test_long_sequence_between_empty_sequences_matches_stepwise_scoring(monkeypatch):
    model = HiddenMarkov.around(np.full(50_000, 1 / 50_000), n_states=4, seed=0)
    batch = np.random.default_rng(0).integers(0, 50_000, 30_000), np.array(
        [0, 30_000, 0]
    )
    chunked_scores = model.log10_likelihoods(*batch)
    monkeypatch.setattr(hidden_markov, "_STEPPED", 30_000)
    assert chunked_scores == pytest.approx(model.log10_likelihoods(*batch), rel=1e-12)
    assert np.isfinite(chunked_scores[1]) and not chunked_scores[::2].any()


def test_expected_counts_for_batched_long_sequences_with_outlier_match_brute_force(
    monkeypatch,
):
    monkeypatch.setattr(hidden_markov, "_STEPPED", 10)
    monkeypatch.setattr(hidden_markov, "_STRETCH", 8)
    model = HiddenMarkov.around(np.full(6, 1 / 6), n_states=4, seed=0)
    sizes = np.array([1, *range(30, 80), 500])
    sequences = [np.random.default_rng(size).integers(0, 6, size) for size in sizes]
    counts, log_likelihood = brute_force.baum_welch_counts(*model, sequences)
    assert model.expected_counts(np.concatenate(sequences), sizes) == (
        pytest.approx(counts),
        pytest.approx(log_likelihood),
    )
    assert model.log10_likelihoods(
        np.concatenate(sequences), sizes
    ).sum() == pytest.approx(log_likelihood)


def test_expected_emissions_match_path_enumeration_for_odd_and_even_state_counts():
    symbols = np.array([2, 0, 2, 3])
    for n_states in 3, 8:
        model = HiddenMarkov.around(np.full(5, 0.2), n_states, seed=0)
        expected = np.zeros((n_states, 5))
        for path in np.ndindex(*[n_states] * len(symbols)):
            path_prob = (
                model.initial[path[0]] * model.transition[path[:-1], path[1:]].prod()
            )
            np.add.at(
                expected,
                (path, symbols),
                path_prob * model.emission[path, symbols].prod(),
            )
        actual = model.expected_counts(symbols, np.array([len(symbols)])).of_states[
            :, 1 + n_states :
        ]
        assert np.allclose(actual, len(symbols) * expected / expected.sum(), rtol=1e-9)
