"""Language ID tests on synthetic languages. Related languages share syllables but use them at different frequencies."""

import random
import tracemalloc
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from followgraph.llm import language_id
from followgraph.llm.kernels.letter_grams import (
    N_FEATURES,
    fit_linear_svm,
    letter_grams,
)
from followgraph.llm.language_id import (
    TrainingConfig,
    list_binary_problems,
    fit_language_id,
    identify_languages,
)
from tests.llm.made_up import (
    collect_row_counts,
    binary,
    create_corpus_df,
    make_edge_case_rows,
)

_WESTERN = "la re mi ção que do ne ti".split()
_EASTERN = "ка ло ми ще ну ра ві зь".split()
_SYLLABLES = {
    "es": _WESTERN,
    "pt": _WESTERN,
    "pt-BR": _WESTERN,
    "ru": _EASTERN,
    "uk": _EASTERN,
    "qq": [*"日本語文字言葉話"],
}


def _generate_text(lang, seed, n_words=60):
    syllable_weights = random.Random(lang).sample(range(1, 9), 8)
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], syllable_weights, k=3))
        for _ in range(n_words)
    )


def _generate_rows(seeds):
    return [
        (seed, _generate_text(lang, seed), lang)
        for seed in seeds
        for lang in _SYLLABLES
    ]


def _create_docs_df(spark, rows):
    return create_corpus_df(spark, rows).withColumnRenamed("source", "lang")


def _build_dense_vectors(texts):
    sparse = letter_grams(binary(texts))
    vectors = np.zeros((len(texts), N_FEATURES))
    vectors[np.repeat(np.arange(len(texts)), sparse.sizes), sparse.features] = (
        sparse.values
    )
    return vectors


@pytest.fixture(scope="module")
def model(small):
    invalid_rows = [
        (1, None, "xx"),
        (2, "12 3", "xx"),
        (3, _generate_text("es", 0), None),
    ]
    return fit_language_id(
        _create_docs_df(small, _generate_rows(range(80)) + invalid_rows)
    )


def test_features_are_square_roots_of_relative_ngram_frequencies():
    ngram_counts = Counter(
        f" {word} "[start : start + size]
        for word in ("ñandú", "a", "ñan")
        for size in range(1, 5)
        for start in range(len(word) + 3 - size)
    )
    del ngram_counts[" "]
    vector, _, reordered, blank = _build_dense_vectors(
        ["Ñandú, 12 a\nÑAN", "other words", "ñan a ñandú", "?"]
    )
    assert sorted(vector[vector > 0] ** 2) == pytest.approx(
        sorted(count / ngram_counts.total() for count in ngram_counts.values())
    )
    assert (vector == reordered).all() and not blank.any()


@pytest.mark.parametrize("slice_bytes", [1, 7, 100])
def test_features_are_independent_of_slice_size(monkeypatch, slice_bytes):
    texts = [
        *(_generate_text(lang, 0) for lang in _SYLLABLES),
        "Ñandú,, 12a\n\nÑAN-e\u0301 x ",
        "",
        " ?! ",
    ]
    unsliced = _build_dense_vectors(texts)
    monkeypatch.setattr(
        "followgraph.llm.kernels.letter_grams._SLICE_BYTES", slice_bytes
    )
    assert all(
        (_build_dense_vectors([text])[0] == vector).all()
        for text, vector in zip(texts, unsliced)
    )


def test_peak_memory_is_under_twice_the_input_size():
    large_input = binary([f"{_generate_text('pt', 0)}\n" * 40_000])
    tracemalloc.start()
    letter_grams(large_input)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 2 * large_input.nbytes


def test_svm_weights_match_gradient_descent():
    texts = [
        _generate_text(lang, seed, 8)
        for lang, n_texts in (("es", 30), ("pt", 10))
        for seed in range(n_texts)
    ]
    signs = np.repeat([1, -1], [30, 10])
    costs = 2.0 * np.repeat([20 / 30, 20 / 10], [30, 10])
    feature_mask = _build_dense_vectors(texts).any(axis=0)
    vectors = _build_dense_vectors(texts)[:, feature_mask] * signs[:, None]
    expected = np.zeros(feature_mask.sum())
    for _ in range(3000):
        expected -= (
            expected - 2 * (costs * np.maximum(1 - vectors @ expected, 0)) @ vectors
        ) / 200
    assert fit_linear_svm(letter_grams(binary(texts)), signs > 0, 2.0, 0)[
        feature_mask
    ] == pytest.approx(expected, abs=0.01)


def test_distinguishes_related_languages_on_unseen_texts(small, model):
    assert (
        model.families == [("es", "pt", "pt-BR"), ("qq",), ("ru", "uk")]
        and len(model.weights) == 3 + 3 + 1
    )
    predictions = (
        identify_languages(
            _create_docs_df(small, _generate_rows(range(100, 200))), model
        )
        .select("lang", "lang_pred")
        .toPandas()
    )
    assert (predictions.lang == predictions.lang_pred).groupby(
        predictions.lang
    ).mean().min() > 0.95


def test_prediction_selects_best_family_then_one_vs_one_winner(small, model):
    rows = [
        (seed, _generate_text(lang, seed, 2), None)
        for seed in range(20)
        for lang in _SYLLABLES
    ] + make_edge_case_rows()
    predictions = identify_languages(
        _create_docs_df(small, rows + [(0, "12 🙂 _ ́", "es")]), model
    ).collect()
    assert Counter(row[:3] for row in predictions) > Counter(rows)
    for row in predictions:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score) == ("und", 0)
            continue
        margins = dict(
            zip(
                list_binary_problems(model.families),
                model.weights @ _build_dense_vectors([row.text])[0],
            )
        )
        (family, _), family_margin = max(
            list(margins.items())[:3], key=lambda item: item[1]
        )
        pairwise_margins = {lang: [] for lang in family}
        for lang_a, lang_b in combinations(family, 2):
            pairwise_margins[lang_a].append(margins[(lang_a,), (lang_b,)])
            pairwise_margins[lang_b].append(-margins[(lang_a,), (lang_b,)])
        best_lang = max(
            family,
            key=lambda lang: (
                sum(margin > 0 for margin in pairwise_margins[lang]),
                min(pairwise_margins[lang], default=1),
            ),
        )
        probabilities = np.clip(
            [
                (family_margin + 1) / 2,
                (min(pairwise_margins[best_lang], default=1) + 1) / 2,
            ],
            0,
            1,
        )
        assert (row.lang_pred, row.score) == (
            best_lang,
            pytest.approx(probabilities.prod()),
        )


def test_long_text_is_classified_without_truncation(small, model):
    text = f"{_generate_text('es', 0, 5_000)} {_generate_text('uk', 0, 100_000)}"
    assert collect_row_counts(
        identify_languages(_create_docs_df(small, [(0, text, "es")]), model),
        "lang_pred",
    ) == {("uk",): 1}


def test_training_sample_is_bounded_and_ignores_ids_duplicates_and_partitioning(
    small, saved_sizes
):
    rows = _generate_rows(range(200))
    config = TrainingConfig(max_texts=20)
    baseline = fit_language_id(_create_docs_df(small, rows), training=config)
    with_duplicates = fit_language_id(
        _create_docs_df(small, [(None, *row[1:]) for row in rows + rows[:1] * 600]),
        training=config,
    )
    assert (
        saved_sizes == [6 * 20] * 2
        and (baseline.weights == with_duplicates.weights).all()
    )


@pytest.mark.parametrize(
    ("labelled", "lang"),
    [([], "und"), ([(0, "sola", "es")], "es")],
    ids=["none", "one"],
)
def test_model_with_fewer_than_two_languages_predicts_constant_label(
    small, labelled, lang
):
    model = fit_language_id(_create_docs_df(small, labelled))
    assert collect_row_counts(
        identify_languages(_create_docs_df(small, _generate_rows([0])), model),
        "lang_pred",
    ) == {(lang,): 6}
    assert identify_languages(_create_docs_df(small, []), model).collect() == []


def test_rejects_model_too_large_to_broadcast(small, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_MACHINES", 6)
    with pytest.raises(ValueError):
        fit_language_id(_create_docs_df(small, _generate_rows([0])))
