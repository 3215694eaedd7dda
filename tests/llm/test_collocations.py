import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from followgraph.llm import collocations
from followgraph.llm.collocations import score_collocations, get_top_collocations
from followgraph.llm.kernels.word_suffixes import BucketRouting, iter_suffix_chunks
from followgraph.llm.phrase_counts import (
    PhraseCountConfig,
    count_phrases,
    route_suffixes,
)
from tests.llm import brute_force
from tests.llm.made_up import binary, create_corpus_df, make_edge_case_rows, words
from tests.support import collect_sorted_rows

_FIXED_PHRASES = (
    "New York",
    "new York City",
    "É é",
    "one two three four five six",
    "ha ha ha",
    "🙂 ￮",
    "x\x00 y",
)


def _generate_rows(n_texts=300):
    def make_text(seed):
        rng = random.Random(seed)
        parts = [
            rng.choice(_FIXED_PHRASES) if rng.random() < 0.2 else word
            for word in words(seed, 60)
        ]
        return "".join(
            part + rng.choice([*"     \t.,;:!?\n\v\f\r", "  ", " , ", *" " * 20])
            for part in parts
        )

    return [
        (i, make_text(i), ["en", "en", "en us", None, "und", ""][i % 6])
        for i in range(n_texts)
    ] + make_edge_case_rows()


def _create_docs_df(spark, rows):
    return create_corpus_df(spark, rows).withColumnRenamed("source", "lang")


@pytest.fixture(scope="module")
def counts():
    return brute_force.phrase_counts(row[1:] for row in _generate_rows())


@pytest.mark.parametrize(
    "counting",
    [
        PhraseCountConfig(5),
        PhraseCountConfig(1, 3, 5000),
        PhraseCountConfig(60, 5, 150),
    ],
    ids=str,
)
def test_phrase_counts_are_exact_regardless_of_suffix_routing(small, counts, counting):
    assert collect_sorted_rows(
        count_phrases(_create_docs_df(small, _generate_rows()), counting)
    ) == sorted(
        (lang, " ".join(phrase), len(phrase), count)
        for (lang, phrase), count in counts.items()
        if len(phrase) <= counting.max_words
        and (count >= counting.min_count or not phrase)
    )


@pytest.mark.parametrize(
    ("session", "absorbed_percent"), [("small", 100), ("large", 60)]
)
def test_scores_and_ranks_match_brute_force(request, counts, session, absorbed_percent):
    docs_df = _create_docs_df(request.getfixturevalue(session), _generate_rows())
    scored_df = score_collocations(
        docs_df, PhraseCountConfig(4, 5, 2000), absorbed_percent
    )
    expected = sorted(brute_force.find_collocations(counts, 4, absorbed_percent))
    assert collect_sorted_rows(scored_df) == expected

    expected_ranks, rank_by_lang = [], Counter()
    for lang, phrase, *_ in sorted(
        expected, key=lambda row: (row[0], -row[3], -row[2], row[1].encode())
    ):
        rank_by_lang[lang] += 1
        expected_ranks.append((lang, rank_by_lang[lang], phrase))
    top_df = get_top_collocations(scored_df, 9).select("lang", "rank", "phrase")
    assert collect_sorted_rows(top_df) == [row for row in expected_ranks if row[1] < 10]


@pytest.mark.parametrize(
    ("slice_bytes", "max_words"), [(1, 5), (9, 1), (9, 2), (100, 5)]
)
def test_text_slicing_preserves_phrase_counts(monkeypatch, slice_bytes, max_words):
    monkeypatch.setattr(
        "followgraph.llm.kernels.word_suffixes._SLICE_BYTES", slice_bytes
    )
    text = " ".join(row[1] for row in _generate_rows()[:10]) + " ..  "
    actual = Counter()
    for suffixes in iter_suffix_chunks(binary([text]), binary(["en"]), max_words):
        for batch in suffixes.parcels(
            BucketRouting(3, np.zeros(1, np.uint64)), salt=0
        ).to_pylist():
            tokens = iter(batch["words"].decode().split(" "))
            for size, weight in zip(batch["sizes"], batch["weights"]):
                suffix = tuple(next(tokens) for _ in range(size))
                actual.update(
                    {("en", suffix[:n_words]): weight for n_words in range(size + 1)}
                )
    expected = brute_force.phrase_counts([(text, "en")])
    assert actual == {
        key: count for key, count in expected.items() if len(key[1]) <= max_words
    }


def test_counts_phrases_across_slice_boundaries(small):
    docs_df = small.range(1).selectExpr(
        "repeat('alpha beta ', 500000) AS text", "'en' AS lang"
    )
    actual = dict(
        collect_sorted_rows(
            count_phrases(docs_df, PhraseCountConfig(max_words=2)).select(
                "phrase", "count"
            )
        )
    )
    assert actual == {
        "": 1_000_000,
        "alpha": 500_000,
        "beta": 500_000,
        "alpha beta": 500_000,
        "beta alpha": 499_999,
    }


def test_scores_are_exact_when_products_exceed_64_bits(small, monkeypatch):
    counts = {
        (): 10**15 + 7,
        ("a",): 10**13 + 1,
        ("b",): 3 * 10**12 + 1,
        ("a", "b"): 10**12 + 3,
    }
    rows = [
        ("en", " ".join(phrase), len(phrase), count) for phrase, count in counts.items()
    ]
    counts_df = small.createDataFrame(
        rows, "lang string, phrase string, n_words bigint, count bigint"
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    expected = brute_force.find_collocations(
        {("en", phrase): count for phrase, count in counts.items()}, 100
    )
    assert collect_sorted_rows(score_collocations(counts_df)) == list(expected)


def test_dominant_bigram_does_not_skew_buckets(small):
    rows = [
        (doc_id, " ".join(f"of the w{doc_id}x{pos}" for pos in range(100)), "en")
        for doc_id in range(300)
    ]
    routed_df = route_suffixes(
        _create_docs_df(small, rows), PhraseCountConfig(bucket_words=3000)
    )
    bucket_sizes = [
        size
        for _, size in routed_df.groupBy("bucket").agg(F.sum(F.size("sizes"))).collect()
    ]
    assert sum(bucket_sizes) == 90_000 and max(bucket_sizes) < 4500


def test_frequent_word_in_single_large_document_does_not_skew_buckets(small):
    rows = [(0, " ".join(f"the w{pos:06}" for pos in range(300_000)), "en")]
    routed_df = route_suffixes(
        _create_docs_df(small, rows), PhraseCountConfig(bucket_words=100_000)
    )
    assert (
        max(
            size
            for _, size in routed_df.groupBy("bucket")
            .agg(F.sum(F.size("sizes")))
            .collect()
        )
        < 120_000
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " .. ", "en")]], ids=["empty", "wordless"]
)
def test_input_without_words_returns_no_collocations(small, rows):
    assert (
        get_top_collocations(
            score_collocations(_create_docs_df(small, rows)), 5
        ).collect()
        == []
    )
