import random
from collections import Counter

import pyarrow as pa
import pytest

from followgraph.llm import near_duplicates
from followgraph.llm.kernels.bitmaps import (
    find_top_candidate_pairs,
    build_parity_bitmaps,
)
from followgraph.llm.kernels.shingles import build_shingle_sets
from followgraph.llm.linking import bridges, crowds, similarity
from followgraph.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    collect_row_counts,
    binary,
    create_corpus_df,
    apply_random_edits,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import final_plan, scaled_out


def _compute_expected_rows(rows, shingle_size):
    for (doc_id, text, _), group in zip(
        rows, brute_force.near_copy_groups([row[1] for row in rows], shingle_size)
    ):
        component_id = min(
            (rows[member][0] for member in group if rows[member][0] is not None),
            default=None,
        )
        yield doc_id, text, len(
            brute_force.shingles(text, shingle_size)
        ), component_id, component_id == doc_id


def _assert_matches_brute_force(spark, rows, config):
    grouped = near_duplicate_groups(create_corpus_df(spark, rows), config)
    expected = Counter(_compute_expected_rows(rows, config.shingle_words))
    assert (
        collect_row_counts(
            grouped, "doc_id", "text", "n_shingles", "component_id", "kept"
        )
        == expected
    )


def test_groups_match_brute_force_for_near_threshold_cluster_chain_and_edge_cases(
    large,
):
    cluster = [
        apply_random_edits(
            apply_random_edits(generate_text("crowd", 100), i % 40, 4),
            f"again {i}",
            1 + i % 9,
        )
        for i in range(300)
    ]
    tokens = [f"t{i}" for i in range(500)]
    chain = [
        " ".join(tokens[start : start + 91]) for start in (*range(0, 300, 10), 301, 311)
    ]
    _assert_matches_brute_force(
        large,
        make_doc_rows([*cluster, *chain, *[generate_text("hot")] * 400, "", ""])
        + make_edge_case_rows(),
        SimilarityConfig(2),
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of distinct candidate pairs in each full-text verification call."""
    pair_counts = []
    original_confirmed = near_duplicates.confirmed

    def confirmed_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "confirmed", confirmed_spy)
    monkeypatch.setattr(bridges, "confirmed", confirmed_spy)
    return pair_counts


def test_two_large_groups_sharing_buckets_need_few_comparisons(
    small, monkeypatch, compared
):
    monkeypatch.delattr(bridges, "Crowds")
    base_texts = generate_text("base", 200), apply_random_edits(
        generate_text("base", 200), "cousin", 7
    )
    _assert_matches_brute_force(
        small,
        make_doc_rows(apply_random_edits(base_texts[i % 2], i, 1) for i in range(600)),
        SimilarityConfig(),
    )
    assert len(compared) == 2 and sum(compared) < 10 * 600


def test_block_comparison_finds_texts_matching_few_cluster_members(large, monkeypatch):
    link_counts = []
    original_links = crowds.Crowds.links

    def links_spy(*args):
        link_counts.append((links := original_links(*args)).n_rows)
        return links

    monkeypatch.setattr(crowds.Crowds, "links", links_spy)
    monkeypatch.setattr(crowds, "_TEXT_STRIP", 4000)
    monkeypatch.setattr(bridges, "_PARTNERS_PER_PASS", ())
    _assert_matches_brute_force(
        large,
        make_doc_rows(
            apply_random_edits(generate_text("base", 150), i, 1 + i % 10)
            for i in range(600)
        ),
        SimilarityConfig(2),
    )
    assert link_counts[0] > 0


def _generate_templated_page(seed, n_words=100):
    """Generate a page where every seventh word is one of three variants, giving a pairwise similarity of about 0.7."""
    rng = random.Random(seed)
    return " ".join(f"w{i}" + rng.choice("abc") * (i % 7 == 3) for i in range(n_words))


def test_templated_pages_need_few_comparisons_and_no_full_text_blocks(
    large, monkeypatch, compared
):
    monkeypatch.delattr(crowds.Crowds, "links")
    monkeypatch.setattr(crowds, "_BITMAP_STRIP", 100_000)
    monkeypatch.setattr(bridges, "_FEW_BLOCKS", 0)
    _assert_matches_brute_force(
        large,
        make_doc_rows(_generate_templated_page(i, 200) for i in range(1000)),
        SimilarityConfig(2),
    )
    assert sum(compared) < 10 * 1000


def test_no_links_are_missed_when_candidates_exceed_per_pass_limit(small, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_LEADERS_PER_TEXT", 1)
    monkeypatch.setattr(bridges, "_FEW_BLOCKS", 0)
    monkeypatch.setattr(bridges, "_PARTNERS_PER_PASS", [1])
    _assert_matches_brute_force(
        small,
        make_doc_rows(_generate_templated_page(i, 150) for i in range(500)),
        SimilarityConfig(2),
    )


@pytest.mark.parametrize("percent", [40, 80, 100])
def test_bitmap_filter_has_no_false_negatives_across_widths(percent):
    texts = [
        " ".join(map(str, range(start, start + size)))
        for size in range(1, 140, 3)
        for start in (0, 0, 4, 9)
    ]
    shingle_sets = build_shingle_sets(binary(texts), 1)
    token_sets = [set(text.split()) for text in texts]
    bitmaps = pa.table(
        {
            "label": range(len(texts)),
            "size": shingle_sets.sizes,
            "body": build_parity_bitmaps(shingle_sets),
        }
    )
    candidate_pairs = {
        pair
        for left, right, _ in find_top_candidate_pairs(
            bitmaps, bitmaps, percent, len(texts)
        )
        for pair in zip(left, right)
    }
    similar_pairs = {
        (left, right)
        for left, left_tokens in enumerate(token_sets)
        for right, right_tokens in enumerate(token_sets)
        if left != right
        and 100 * len(left_tokens & right_tokens)
        >= percent * len(left_tokens | right_tokens)
    }
    assert similar_pairs <= candidate_pairs and len(candidate_pairs) < 1.3 * len(
        similar_pairs
    )


def test_pair_verification_uses_skew_join_for_hot_key(spark, monkeypatch):
    session = scaled_out(spark)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    monkeypatch.setattr(similarity, "settle", final_plan)
    bodies = session.range(5000).selectExpr("id", "binary(sha(string(id)))")
    pairs = session.range(1, 5000).selectExpr(
        "id AS src", "id DIV 5000 AS dst", "id AS src_label", "0L AS dst_label"
    )
    plan = similarity.confirmed(pairs, 5000, bodies, SimilarityConfig())
    assert any("skew=true) [dst" in line for line in plan.splitlines())


def test_keeps_exactly_one_row_per_group(small):
    rows = (
        make_doc_rows(
            [
                generate_text(1, 200),
                apply_random_edits(generate_text(1, 200), 1, 1),
                generate_text(2),
            ]
        )
        + make_edge_case_rows()
    )
    docs = create_corpus_df(small, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_row_counts(deduplicated, "doc_id", "text") == Counter(
        {expected[:2] for expected in _compute_expected_rows(rows, 5) if expected[-1]}
    )


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_empty_input_returns_no_rows(small, operator):
    assert not operator(create_corpus_df(small, [])).collect()
