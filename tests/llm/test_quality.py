import re
from collections import Counter
from math import log

import numpy as np
import pytest
import xxhash

from followgraph.llm import quality
from followgraph.llm.kernels.arrays import chain
from followgraph.llm.quality import PASSAGE_NGRAMS, ResampleConfig, fit_log_ratios
from followgraph.llm.support.samples import uniform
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


def _generate_corrupted_text(seed):
    """Generate low-quality text by inserting separators or repeating each token."""
    tokens = words(seed, 40)
    return [
        " | ".join(tokens),
        "$$$ ".join(tokens),
        " ".join(token for token in tokens for _ in range(6)),
    ][seed % 3]


def _ids(spark, ids):
    return literal_table(spark, [(doc_id,) for doc_id in ids], "doc_id bigint")


def test_keeps_unlabelled_clean_text_and_drops_corrupted_text(large):
    docs = create_corpus_df(
        large,
        make_doc_rows(
            generate_text(i, 20 + i) if i < 400 else _generate_corrupted_text(i)
            for i in range(480)
        ),
    )
    resampler = ResampleConfig(
        docs,
        fit_log_ratios(
            docs, _ids(large, [*range(0, 400, 2), 0, None]), max_targets=150
        ),
    )
    assert resampler.kept().columns == docs.columns
    assert (
        collect_row_counts(resampler.kept(), "doc_id")
        == collect_row_counts(resampler.verdicts().filter("kept"), "doc_id")
        == {(i,): 1 for i in range(400)}
    )


def _compute_reference_buckets(text, n_buckets):
    word_hashes = [
        xxhash.xxh3_64_intdigest(word.encode())
        for word in brute_force.normalized_words(text)
    ]
    unigrams = [
        1 if current == previous else current
        for previous, current in zip([0, *word_hashes], word_hashes)
    ]
    bigrams = chain(
        np.array([0, *unigrams][:-1], np.uint64), np.array(unigrams, np.uint64)
    ).tolist()
    punctuation = re.findall(
        rb"[\x00-\x08\x0E-\x1F!-/:-@\[-`{-\x7F]+", (text or "").encode()
    )
    return [
        value % n_buckets
        for value in (*unigrams, *bigrams, *map(xxhash.xxh3_64_intdigest, punctuation))
    ]


def test_log_ratios_gumbel_keys_and_top_k_match_reference(small):
    texts = [
        *(generate_text(i, 10 + i) for i in range(60)),
        *map(_generate_corrupted_text, range(20)),
        *(row[1] for row in make_edge_case_rows()),
    ]
    docs = create_corpus_df(small, make_doc_rows(texts))
    buckets = [_compute_reference_buckets(text, 97) for text in texts]
    raw_counts, target_counts = (
        Counter(bucket for doc_buckets in subset for bucket in doc_buckets)
        for subset in (buckets, buckets[:30])
    )
    log_ratios = [
        log(
            (target_counts[bucket] + 5)
            / (raw_counts[bucket] * target_counts.total() / raw_counts.total() + 5)
        )
        for bucket in range(97)
    ]
    fitted = fit_log_ratios(docs, _ids(small, range(30)), n_buckets=97)
    assert fitted == pytest.approx(log_ratios)

    gumbel_keys = {
        doc_id: PASSAGE_NGRAMS
        * np.mean([log_ratios[bucket] for bucket in buckets[doc_id]])
        - log(-log(uniform_sample))
        for doc_id, uniform_sample in docs.select("doc_id", uniform(0)).collect()
        if buckets[doc_id]
    }
    result = (
        ResampleConfig(docs, fitted, k=25).verdicts().filter("n_ngrams > 0").collect()
    )
    assert {row.doc_id: row.gumbel_key for row in result} == pytest.approx(
        gumbel_keys, abs=1e-3
    )
    assert {row.doc_id for row in result if row.kept} == set(
        sorted(gumbel_keys, key=gumbel_keys.get)[-25:]
    )


def test_samples_exactly_k_rows_in_proportion_to_weights(small):
    log_ratios = np.zeros(1000)
    for buckets, _ in quality._hash_ngrams(binary(["heavy"]), len(log_ratios)):
        log_ratios[buckets] = log(3) / PASSAGE_NGRAMS
    sample_counts = collect_row_counts(
        ResampleConfig(
            create_corpus_df(small, make_doc_rows(["heavy", "light"] * 10_000)),
            log_ratios,
            k=800,
        ).kept(),
        "text",
    )
    assert sample_counts.total() == 800 and sample_counts[
        "heavy",
    ] / 800 == pytest.approx(0.75, abs=0.05)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_empty_target_set_keeps_all_non_blank_texts(small, rows):
    docs = create_corpus_df(small, rows)
    resampler = ResampleConfig(docs, fit_log_ratios(docs, _ids(small, [])))
    assert collect_row_counts(resampler.verdicts(), "doc_id", "kept") == Counter(
        (row[0], bool((row[1] or "").strip())) for row in rows
    )
