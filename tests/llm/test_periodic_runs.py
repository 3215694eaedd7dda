import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from followgraph.llm.kernels.lyndon_runs import (
    compute_lyndon_groups,
    find_periodic_runs,
    find_repetitive_regions,
)
from followgraph.llm.periodic_runs import RunRule, find_runs, most_repeated_run
from tests.llm import brute_force
from tests.llm.made_up import (
    collect_row_counts,
    create_corpus_df,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import final_plan


def _fibonacci_word(n_steps):
    previous, current = ["b"], ["a"]
    for _ in range(n_steps):
        previous, current = current, current + previous
    return current


def _generate_periodic_text(seed):
    """Generate text with adjacent and nested runs of varying periods, which may end mid-period."""
    rng, tokens = random.Random(seed), []
    for part in range(rng.randint(1, 5)):
        unit = (
            rng.choices("aAb", k=rng.randint(1, 9))
            if seed % 2
            else words(seed + part, rng.randint(1, 12))
        )
        tokens += (unit * 40)[
            : rng.choice([5, 23, 24, 25, 3 * len(unit) - 1, 3 * len(unit), 40])
        ]
    return "".join(
        word + rng.choice([" ", " ", "\n", " \t"])
        for word in tokens * rng.choice([1, 1, 2, 3])
    )


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.integers(0, 3), max_size=30))
def test_finds_longest_lyndon_words_and_groups_equal_ones(ranks):
    lengths, groups = compute_lyndon_groups(ranks)
    expected = brute_force.lyndon_factorization(tuple(ranks))
    assert lengths == list(map(len, expected))
    assert len(set(groups)) == len(set(expected)) == len(set(zip(groups, expected)))


def test_runs_match_brute_force_for_all_short_binary_sequences():
    for symbols in product((0, 1), repeat=11):
        runs = [
            (start, length, period)
            for start, period, length in find_periodic_runs(np.array(symbols), 1, 3)
        ]
        assert runs == brute_force.periodic_runs(symbols, min_words=1)


def test_shortest_run_is_one_repetitive_region_for_any_rule_and_period():
    for min_words, min_repeats, period in product(
        range(1, 41), range(3, 7), range(1, 16)
    ):
        rule = RunRule(min_words, min_repeats)
        length = max(min_words, min_repeats * period)
        regions = find_repetitive_regions(
            np.arange(length) % period, np.array([length]), rule.recurring_words
        )
        assert regions.tolist() == [[0, length]], (rule, period)


@pytest.mark.parametrize(
    "rule", [RunRule(), RunRule(1, 3), RunRule(10, 4), RunRule(26, 3)], ids=str
)
def test_runs_and_collapsed_text_match_brute_force(small, rule):
    long_periodic_texts = (
        " ".join(_fibonacci_word(14)),
        f"{generate_text(1)} {' '.join(words(2, 1500) * 3)} {generate_text(3)}",
    )
    rows = (
        make_doc_rows([*map(_generate_periodic_text, range(300)), *long_periodic_texts])
        + make_edge_case_rows()
    )
    result = (
        find_runs(create_corpus_df(small, rows), rule)
        .withColumn("best", most_repeated_run())
        .collect()
    )
    assert Counter(row[:3] for row in result) == Counter(rows)
    for row in result:
        tokens = brute_force.split_on_whitespace(row.text)
        runs = brute_force.periodic_runs(tokens, rule.min_words, rule.min_repeats)
        assert (row.n_words, row.runs) == (len(tokens), runs)
        assert row.best == max(runs, key=lambda run: run[1] / run[2], default=None)
        assert brute_force.split_on_whitespace(
            row.collapsed_text
        ) == brute_force.collapse_runs(tokens, runs)
        assert runs or row.collapsed_text == row.text


def test_collapsing_preserves_whitespace_and_runs_do_not_span_documents(small):
    texts = [" Tí\n\n" + "go on " * 12 + "\nEnd\n", "ha " * 23, "ha " * 23]
    result = find_runs(create_corpus_df(small, make_doc_rows(texts)).coalesce(1))
    assert collect_row_counts(result, "collapsed_text") == {
        (" Tí\n\ngo on \nEnd\n",): 1,
        (texts[1],): 2,
    }


def test_collapses_single_large_run_without_shuffle(small):
    result = find_runs(
        small.range(1).selectExpr("repeat('a a b ', 200000) AS text")
    ).select("runs", "collapsed_text")
    assert "Exchange" not in final_plan(result)
    assert result.collect() == [([(0, 600_000, 3)], "a a b ")]


def test_handles_empty_input_and_rejects_min_repeats_of_two(small):
    assert find_runs(create_corpus_df(small, [])).collect() == []
    with pytest.raises(ValueError):
        RunRule(min_repeats=2)
