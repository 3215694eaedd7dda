import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from followgraph.errors import NotConvergedError
from followgraph.llm.kernels.hidden_markov import HiddenMarkov
from followgraph.llm.language_model import fit_language_model, score_texts
from tests.llm import brute_force
from tests.llm.made_up import (
    create_corpus_df,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import final_plan, scaled_out


def _tokenize(text):
    return [*brute_force.split_on_whitespace(brute_force.ascii_lower(text)), ""]


def _compute_model_score(model, counts, tokens):
    symbols = {
        word.decode(): rank
        for rank, word in enumerate(model.head.words[: model.head.rare].to_pylist())
    }
    rare_weight = 0.1 + sum(
        count + 0.1 for word, count in counts.items() if word not in symbols
    )
    state_probs, score = model.chain.initial, 0.0
    for token in tokens:
        prob_given_symbol = (
            1 if token in symbols else (counts[token] + 0.1) / rare_weight
        )
        joint = (
            state_probs
            * model.chain.emission[:, symbols.get(token, -1)]
            * prob_given_symbol
        )
        score += log10(joint.sum())
        state_probs = joint / joint.sum() @ model.chain.transition
    return score


def test_scores_match_reference_with_most_words_outside_head_vocabulary(large):
    training_rows = (
        make_doc_rows(generate_text(i, 300) for i in range(20))
        + make_edge_case_rows()[:9]
    )
    model = fit_language_model(
        create_corpus_df(large, training_rows), n_states=3, n_symbols=10, head_words=60
    )
    counts = Counter(token for _, text, _ in training_rows for token in _tokenize(text))
    assert (model.n_tokens, model.n_types) == (
        counts.total(),
        len(counts),
    ) and 10 < len(model.head.words) <= 61

    rows = training_rows[:3] + make_edge_case_rows()
    docs = create_corpus_df(large, rows)
    scored = score_texts(docs.withColumn("original", docs.text), model).collect()
    assert Counter((row.doc_id, row.original, row.source) for row in scored) == Counter(
        rows
    )
    for row in scored:
        tokens, total = _tokenize(row.original), counts.total() + 0.1 * (
            len(counts) + 1
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(log10((counts[token] + 0.1) / total) for token in tokens), rel=1e-9
        )
        assert row.score == pytest.approx(
            _compute_model_score(model, counts, tokens), rel=1e-9
        )


def test_fit_matches_single_process_baum_welch_at_convergence(large):
    texts = [generate_text(i, 40) + " zig zag" * i for i in range(12)] + [
        generate_text("long", 1500) + " zig zag" * 50,
        None,
    ]
    docs = create_corpus_df(large, make_doc_rows(texts))
    model = fit_language_model(docs, n_states=3, n_symbols=20, tolerance=1e-5)
    symbols = {
        word.decode(): rank
        for rank, word in enumerate(model.head.words[:19].to_pylist())
    }
    sequences = [
        [symbols.get(token, 19) for token in _tokenize(text)] for text in texts
    ]
    weights = np.bincount(np.concatenate(sequences)) + 0.1 * np.array(
        [1] * 19 + [model.n_types - 18]
    )

    reference_hmm, likelihoods = HiddenMarkov.around(weights / weights.sum(), 3, 0), []
    while len(gains := np.abs(np.diff(likelihoods))) < 3 or gains[-1] > min(
        gains[-2], 1e-5 * model.n_tokens
    ):
        counts, likelihood = brute_force.baum_welch_counts(*reference_hmm, sequences)
        reference_hmm = HiddenMarkov.from_counts(counts, 20 * weights / weights.sum())
        likelihoods.append(likelihood)
    assert len(likelihoods) > 5
    assert all(
        fitted == pytest.approx(expected, rel=1e-7)
        for fitted, expected in zip(model.chain, reference_hmm)
    )
    with pytest.raises(NotConvergedError):
        fit_language_model(docs, n_states=3, n_symbols=20, max_passes=3)


def test_hmm_learns_topics_and_beats_unigram_baseline_on_unseen_text(small):
    def generate_topic_text(seed):
        return " ".join(
            f"topic{seed % 2}word{word}"
            for word in random.Random(seed).choices(range(20), k=100)
        )

    model = fit_language_model(
        create_corpus_df(small, make_doc_rows(map(generate_topic_text, range(100)))),
        n_states=4,
    )
    scored = score_texts(
        create_corpus_df(
            small, make_doc_rows(map(generate_topic_text, range(100, 120)))
        ),
        model,
    ).collect()
    assert all(row.score > row.base_score + 0.8 * 100 * log10(2) for row in scored)


def test_frequent_out_of_vocabulary_word_uses_skew_join(spark):
    session = scaled_out(spark)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    model = fit_language_model(create_corpus_df(session, make_doc_rows(["two words"])))
    scored = score_texts(
        session.range(20_000, numPartitions=4).selectExpr(
            "id AS doc_id", "'unseen' AS text"
        ),
        model,
    )
    assert any("skew=true) [word" in line for line in final_plan(scored).splitlines())
    assert scored.groupBy("n_tokens", "n_known").count().collect() == [(2, 1, 20_000)]


def test_handles_empty_training_or_scoring_input(small):
    model = fit_language_model(create_corpus_df(small, []))
    (row,) = score_texts(
        create_corpus_df(small, make_doc_rows(["two words"])), model
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        pytest.approx(0),
    ) and -10 < row.score < 0
    assert not score_texts(create_corpus_df(small, []), model).collect()
