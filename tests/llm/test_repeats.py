from collections import Counter

import pytest

from followgraph.llm import repeats
from followgraph.llm.repeats import remove_repeats
from tests.llm import brute_force
from tests.llm.made_up import (
    create_corpus_df,
    apply_random_edits,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
)


def _assert_matches_brute_force(spark, rows, min_length, **options):
    result = remove_repeats(
        create_corpus_df(spark, rows), min_length, **options
    ).collect()
    expected = [
        (*row[:2], *reference)
        for row, reference in zip(
            rows,
            brute_force.remove_repeated_spans([row[1] for row in rows], min_length),
        )
    ]
    actual = [
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in result
    ]
    assert Counter(actual) == Counter(expected)
    assert all(
        row.n_bytes
        == len((row.text or "").encode())
        == row.n_removed + len(row.kept_bytes)
        for row in result
    )


def test_spans_match_brute_force_for_length_threshold_multibyte_characters_and_edge_cases(
    small,
):
    ascii_texts = [generate_text(seed, 60).encode().hex() for seed in range(5)]
    texts = [
        *(f"{delimiter}{ascii_texts[0][:199]}{delimiter}" for delimiter in "<>"),
        *(f"{delimiter}{ascii_texts[1][:200]}{delimiter}" for delimiter in "<>"),
        *(f"{ascii_texts[2][:199]}{letter}" for letter in "éè"),
        ascii_texts[3][:150],
        ascii_texts[3][150:300],
        ascii_texts[3][:300],
        f"{ascii_texts[4][:250]}-{ascii_texts[4][:250]}",
        f"{ascii_texts[1][:200]}{ascii_texts[4][:200]}",
        "b" * 200,
        "c" * 201,
        *(apply_random_edits(generate_text("near", 300), seed, 3) for seed in range(6)),
        *["short copy"] * 2,
    ]
    _assert_matches_brute_force(
        small, make_doc_rows(texts) + make_edge_case_rows(), 200
    )


def test_frequent_passage_is_split_into_bounded_groups(large, monkeypatch):
    max_group_sizes = []
    original_repeated_spans = repeats._repeated_spans

    def repeated_spans_spy(segments, length):
        max_group_sizes.append(
            max(
                Counter(
                    key
                    for key, _ in segments.select("key", "digest").distinct().collect()
                ).values()
            )
        )
        return original_repeated_spans(segments, length)

    monkeypatch.setattr(repeats, "_repeated_spans", repeated_spans_spy)
    texts = [
        f"{generate_text(i, 9)} {generate_text('common', 25)} {generate_text(-i, 9)}"
        for i in range(300)
    ]
    _assert_matches_brute_force(
        large, make_doc_rows([*texts, *[generate_text("hot")] * 200]), 50, max_group=4
    )
    assert max_group_sizes[0] <= 4


def test_handles_empty_input_and_rejects_too_small_min_length(small):
    _assert_matches_brute_force(small, [], 200)
    with pytest.raises(ValueError):
        remove_repeats(create_corpus_df(small, []), 3)
