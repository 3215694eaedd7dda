"""Tests for the production queries against the sample corpus."""

from hashlib import sha256
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from followgraph.llm import queries
from tests.brute_force import roc_auc
from tests.llm import brute_force
from tests.support import (
    assert_matches_reference_sql,
    get_reference_sql,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def texts(folder):
    documents = (
        pq.read_table(folder / "documents.parquet").sort_by("doc_id").to_pydict()
    )
    return dict(zip(documents["doc_id"], documents["text"]))


@pytest.fixture(scope="module")
def labels(folder):
    return pq.read_table(folder / "labels.parquet").to_pandas()


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.near_duplicates,
        queries.phrase_collocations,
    ],
)
def test_query_matches_reference_sql(small, folder, query):
    result = query(small, str(folder)).toArrow()
    assert_matches_reference_sql(
        result, get_reference_sql(query), folder, ["documents", "benchmark"]
    )


def test_toxicity_is_accurate_on_the_held_out_labels(small, folder, labels):
    held_out = (
        queries.toxicity_scores(small, str(folder))
        .where("held_out")
        .toPandas()
        .merge(labels)
    )
    assert roc_auc(held_out.score.tolist(), (held_out.toxic == 1).tolist()) > 0.95
    assert (held_out.predicted == held_out.toxic).mean() > 0.95


def test_resampling_separates_high_and_low_quality_text_without_negative_labels(
    small, folder, labels
):
    retention_rates = (
        queries.quality_resampling(small, str(folder))
        .toPandas()
        .merge(labels)
        .groupby("quality")
        .kept.mean()
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05


def test_shards_are_balanced_and_record_document_size_and_checksum(
    small, folder, texts
):
    assignments = (
        queries.balanced_shards(small, str(folder)).toPandas().sort_values("doc_id")
    )
    expected = [
        [doc_id, len(text.encode()) + 16, crc32(text.encode())]
        for doc_id, text in texts.items()
    ]
    shard_bytes = assignments.groupby("shard")["size"].sum()
    assert assignments[["doc_id", "size", "text_crc32"]].values.tolist() == expected
    assert (
        shard_bytes.index.tolist() == list(range(40))
        and shard_bytes.max() < 1.1 * shard_bytes.mean()
    )


def test_repeated_passages_match_brute_force(small, data_root):
    documents = (
        pq.read_table(data_root / "sf0.001" / "documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    reference = zip(
        documents["doc_id"],
        map(str.encode, documents["text"]),
        brute_force.remove_repeated_spans(documents["text"], 200),
    )
    assert collect_sorted_rows(
        queries.repeated_passages(small, str(data_root / "sf0.001"))
    ) == [
        (
            doc_id,
            len(text_bytes),
            len(text_bytes) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text_bytes, (spans, kept_bytes) in reference
    ]


def test_typical_sources_drop_only_documents_failing_base_rules(small, folder, texts):
    result = queries.host_quality_rules(small, str(folder)).select(
        "doc_id", "n_repeat_words", "kept"
    )
    counts = {
        doc_id: brute_force.compute_rule_counts(text) for doc_id, text in texts.items()
    }
    assert collect_sorted_rows(result) == [
        (doc_id, n_repeat_words, not failed)
        for doc_id, (*_, n_repeat_words, failed) in counts.items()
    ]


def test_language_model_beats_unigram_baseline_on_held_out_split(small, folder, texts):
    scored = (
        queries.language_model_scores(small, str(folder))
        .toPandas()
        .sort_values("doc_id")
    )
    assert scored.held_out.tolist() == [
        crc32(str(doc_id).encode()) % 10 == 0 for doc_id in texts
    ]
    assert set(scored.train_tokens) == {scored.n_tokens[~scored.held_out].sum()}
    assert (
        scored.score[scored.held_out].sum() > scored.base_score[scored.held_out].sum()
    )


def test_licence_scan_detects_every_standalone_notice_line(small, folder, texts):
    licences_by_doc = dict(
        collect_sorted_rows(
            queries.licence_scan(small, str(folder)).select("doc_id", "licences")
        )
    )
    assert licences_by_doc.keys() == texts.keys()
    for doc_id, text in texts.items():
        assert "MIT" in licences_by_doc[
            doc_id
        ] or "Released under the MIT License." not in text.split("\n")
        assert (
            not licences_by_doc[doc_id]
            or "licen" in text.lower()
            or "rights" in text.lower()
        )


def test_source_mixing_assigns_each_document_a_unique_position(small, folder, texts):
    mixed = queries.source_mixing(small, str(folder)).toPandas()
    assert sorted(mixed.doc_id) == list(texts) and mixed.position.is_unique


def test_language_id_is_accurate_on_held_out_split(small, folder, texts):
    langs = pq.read_table(
        folder / "documents.parquet", columns=["doc_id", "lang"]
    ).to_pandas()
    predictions = (
        queries.language_identification(small, str(folder))
        .toPandas()
        .merge(langs)
        .sort_values("doc_id")
    )
    assert predictions.held_out.tolist() == [
        crc32(str(doc_id).encode()) % 4 == 2 for doc_id in texts
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97 and predictions.score.between(0, 1).all()
