from collections import Counter

import pytest

from followgraph.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    find_contamination,
)
from followgraph.sources.tables import literal_table
from tests.llm import brute_force
from tests.llm.made_up import (
    collect_row_counts,
    create_corpus_df,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
    words,
)

LONG_ITEM_WORDS = words("item", 30)
BENCHMARK_ITEMS = [
    *[(10, " ".join(LONG_ITEM_WORDS))] * 2,
    (9, " ".join(LONG_ITEM_WORDS[10:28])),
    (100, "Short, item!"),
    (2, "echo echo"),
    (None, "nameless"),
    (3, None),
    (4, "?!"),
]
TEXTS = [
    f"{generate_text(1)} {', '.join(LONG_ITEM_WORDS).replace('k', 'K')}. {generate_text(2)} short\nITEM",
    " ".join(LONG_ITEM_WORDS[:12]),
    " ".join(LONG_ITEM_WORDS[12:13]),
    f"{' '.join(LONG_ITEM_WORDS[:13])} {generate_text(3, 247)}",
    f"{' '.join(LONG_ITEM_WORDS[:13])} {generate_text(3, 248)}",
    "short item nameless item short",
]


def _create_benchmark_df(spark, items):
    return literal_table(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize(
    "search",
    [ContaminationConfig(), ContaminationConfig(shard_bytes=300, portion_bytes=150)],
    ids=["whole", "in_portions"],
)
def test_contamination_matches_brute_force(small, search):
    rows = make_doc_rows(TEXTS) + make_edge_case_rows()
    actual = find_contamination(
        create_corpus_df(small, rows),
        _create_benchmark_df(small, BENCHMARK_ITEMS),
        search,
    ).collect()
    assert Counter(row[:3] for row in actual) == Counter(rows)
    for row in actual:
        n_words, matched_positions, item_ids = brute_force.contamination(
            row.text, BENCHMARK_ITEMS, 13
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(matched_positions),
            item_ids,
        )
        assert row.contaminated == (
            len(matched_positions) > 0 and 20 * len(matched_positions) >= n_words
        )
        word_spans = tuple(
            (span.first_word, span.first_word + span.n_words) for span in row.spans
        )
        assert word_spans == brute_force.contiguous_spans(matched_positions)
        unmatched = [
            word
            for i, word in enumerate(brute_force.normalized_words(row.text))
            if i not in matched_positions
        ]
        assert brute_force.normalized_words(row.clean_text) == unmatched and (
            matched_positions or row.clean_text == row.text
        )


def test_chunked_benchmark_materializes_only_matches(large, saved_sizes):
    docs_df = create_corpus_df(
        large,
        make_doc_rows(TEXTS + [generate_text(i) for i in range(10, 200)])
        + [(0, TEXTS[0], "a")] * 200,
    )
    clean_df = drop_contaminated(
        docs_df,
        _create_benchmark_df(large, BENCHMARK_ITEMS),
        ContaminationConfig(portion_bytes=100),
    )
    assert sorted(collect_row_counts(clean_df, "doc_id").elements()) == [
        (i,) for i in range(196) if i not in (0, 3, 5)
    ]
    assert len(saved_sizes) > 2 and 0 < max(saved_sizes) <= 4


def test_drops_document_at_exactly_five_percent_contamination(small):
    docs_df = create_corpus_df(small, make_doc_rows(TEXTS))
    clean_df = drop_contaminated(docs_df, _create_benchmark_df(small, BENCHMARK_ITEMS))
    assert clean_df.columns == docs_df.columns and sorted(
        collect_row_counts(clean_df, "doc_id")
    ) == [(1,), (2,), (4,)]


def test_handles_empty_corpus_or_benchmark(small):
    assert not collect_row_counts(
        find_contamination(
            create_corpus_df(small, []), _create_benchmark_df(small, BENCHMARK_ITEMS)
        ),
        "n_hit",
    )
    assert collect_row_counts(
        find_contamination(
            create_corpus_df(small, make_doc_rows(TEXTS)),
            _create_benchmark_df(small, []),
        ),
        "n_hit",
    ) == {(0,): len(TEXTS)}
