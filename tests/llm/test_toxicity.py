import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest
import xxhash

from followgraph.llm import toxicity
from followgraph.llm.kernels import subword_bags
from followgraph.llm.kernels.arrays import chain, mix64
from followgraph.llm.kernels.subword_bags import (
    SubwordModel,
    TrainingConfig,
    gradients,
    train,
)
from followgraph.llm.toxicity import fit_toxicity, score_toxicity
from followgraph.sources.tables import literal_table
from tests.llm import brute_force
from tests.llm.made_up import (
    collect_row_counts,
    binary,
    create_corpus_df,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
    words,
)

# Synthetic insults, and misspelled variants that never appear in the training data.
INSULTS = "grubworm", "flobhead", "snotwick"
MISSPELLINGS = "grubwormm", "fl0bhead", "SNOTWICKS"

FAST_TRAINING_CONFIG = TrainingConfig(n_buckets=1 << 16)


def _generate_toxic_text(seed, insults):
    tokens = words(seed, 60) + random.Random(seed).choices(insults, k=3)
    return " ".join(random.Random(seed).sample(tokens, len(tokens)))


def _labels(spark, label_rows):
    return literal_table(spark, label_rows, "doc_id bigint, toxic int")


def test_classifies_unseen_texts_and_misspellings_and_scores_edge_cases(small):
    rows = (
        make_doc_rows(
            generate_text(i, 60) if i % 4 else _generate_toxic_text(i, INSULTS)
            for i in range(400)
        )
        + make_edge_case_rows()
    )
    label_rows = [(i, int(i % 4 == 0)) for i in range(400)] + [
        (0, 0),
        (None, 1),
        (1, None),
        (-6, 0),
        (-(2**63), 0),
    ]
    model = fit_toxicity(
        create_corpus_df(small, rows),
        _labels(small, label_rows),
        training=FAST_TRAINING_CONFIG,
    )

    unseen_seeds = range(1000, 1100)
    assert (
        model.scorer()(binary(generate_text(seed, 60) for seed in unseen_seeds)) < 0.5
    ).all()
    assert (
        model.scorer()(
            binary(_generate_toxic_text(seed, INSULTS) for seed in unseen_seeds)
        )
        >= 0.5
    ).all()
    assert (
        model.scorer()(
            binary(_generate_toxic_text(seed, MISSPELLINGS) for seed in unseen_seeds)
        )
        >= 0.5
    ).mean() > 0.8

    scored = score_toxicity(create_corpus_df(small, rows), model).collect()
    assert Counter(row[:3] for row in scored) == Counter(rows)
    assert [row.score for row in scored] == model.scorer()(
        binary(row.text for row in scored)
    ).tolist()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )


def _compute_reference_score(model, text):
    """Apply the linear layer and softmax to the mean embedding of all words and their 3- to 6-character n-grams."""
    hashes = []
    for word in brute_force.normalized_words(text):
        code_points = np.array(
            [[ord(character)] for character in f" {word.lower()} "], np.uint64
        )
        ngrams = (
            code_points[i : i + size]
            for size in range(3, 7)
            for i in range(len(code_points) - size + 1)
        )
        hashes += [
            xxhash.xxh3_64_intdigest(word.encode()),
            *(reduce(chain, g[1:], mix64(g[0])).item() for g in ngrams),
        ]
    mean = model.embeddings[[value % len(model.embeddings) for value in hashes]].sum(
        axis=0
    ) / max(len(hashes), 1)
    exp_logits = np.exp(mean @ model.weights + model.bias)
    return exp_logits[1] / exp_logits.sum()


def test_scores_and_gradients_match_reference_model(small):
    texts = [generate_text(1, 6), "É é, 日本語 🙂 x_y", "a", "", None]
    labels = np.array([1, 0, 1, 0, 1])
    model = SubwordModel(
        *(np.random.default_rng(0).normal(size=shape) for shape in ((23, 3), (3, 2), 2))
    )
    scored = (
        score_toxicity(create_corpus_df(small, make_doc_rows(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        [_compute_reference_score(model, text) for text in texts]
    )

    def compute_loss():
        return -np.mean(
            [
                np.log(abs(1 - label - _compute_reference_score(model, text)))
                for text, label in zip(texts, labels)
            ]
        )

    grads = gradients(model, binary(texts), labels)
    embedding_grads = np.zeros((23, 3))
    base_loss = compute_loss()
    embedding_grads[grads.used] = np.outer(grads.buckets, model.weights @ [-1, 1])
    expected = (
        embedding_grads,
        np.outer(grads.weights, [-1, 1]),
        np.array([-grads.bias, grads.bias]),
    )
    for params, param_grads in zip(model, expected):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                param_grads[index], abs=1e-5
            )
            params[index] -= 1e-6


def test_each_epoch_uses_all_training_texts_and_duplicates_are_held_out_together(
    monkeypatch,
):
    texts = [
        _generate_toxic_text(i, INSULTS) if i % 3 else generate_text(i, 60)
        for i in [*range(100), *range(20)]
    ]
    seen_by_model = {}

    def gradients_spy(model, batch, labels):
        seen_by_model.setdefault(id(model), (model, Counter()))[1].update(
            text.decode() for text in batch.to_pylist()
        )
        return gradients(model, batch, labels)

    monkeypatch.setattr(subword_bags, "gradients", gradients_spy)
    train(
        binary(texts),
        np.array([int(i % 100 % 3 > 0) for i in range(120)]),
        FAST_TRAINING_CONFIG,
    )
    (_, trial_counts), (_, final_counts) = seen_by_model.values()
    n_epochs = final_counts[texts[50]]
    assert final_counts == Counter(texts * n_epochs)
    assert trial_counts == Counter(
        [text for i, text in enumerate(texts) if i % 5 < 4]
        * (n_epochs + FAST_TRAINING_CONFIG.patience)
    )


def test_training_sample_respects_size_limits(small):
    docs_df = create_corpus_df(small, make_doc_rows(["x" * 100] * 200))
    labels_df = _labels(small, [(i, int(i < 20)) for i in range(200)])
    assert Counter(
        toxicity._sample_training_examples(docs_df, labels_df, 30, 10**6, 0)[
            "toxic"
        ].to_pylist()
    ) == {0: 30, 1: 20}
    assert (
        toxicity._sample_training_examples(docs_df, labels_df, 30, 1050, 0).num_rows
        == 10
    )


def test_predicts_non_toxic_without_training_examples(small):
    model = fit_toxicity(
        create_corpus_df(small, []), _labels(small, []), training=FAST_TRAINING_CONFIG
    )
    assert collect_row_counts(
        score_toxicity(create_corpus_df(small, make_edge_case_rows()), model),
        "predicted",
    ) == {(0,): len(make_edge_case_rows())}
    assert not score_toxicity(create_corpus_df(small, []), model).collect()
