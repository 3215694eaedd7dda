from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from followgraph.llm.host_rules import extract_domain, fit_prior, apply_host_rules
from followgraph.sources.tables import literal_table
from tests.llm import brute_force
from tests.llm.made_up import (
    collect_row_counts,
    create_corpus_df,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import final_plan

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_rule_counts_match_brute_force_without_python_udfs(small):
    distinct_words = [f"w{i}" for i in range(60)]
    texts = [
        "a b c",
        "a a a a",
        "a b c A b c a b\nc",
        "x\nx\n\n\n \n \nx\r\nx \n#*$%&|<>!",
        " ".join(distinct_words[:49]),
        " ".join(distinct_words[:45] + distinct_words[:15]),
        " ".join(distinct_words[:44] + distinct_words[:15]),
    ]
    rows = make_doc_rows(texts) + make_edge_case_rows()
    result_df = apply_host_rules(create_corpus_df(small, rows), col("source"))
    assert collect_row_counts(result_df, "doc_id", *COUNT_COLUMNS) == Counter(
        (row[0], *brute_force.compute_rule_counts(row[1])) for row in rows
    )
    assert (True, True) not in collect_row_counts(
        result_df, "base_failed", "kept"
    ) and "Python" not in final_plan(result_df)


def test_drops_valid_pages_of_spam_host_but_not_of_low_volume_host(large):
    hosts = {f"site{i}.example": (i % 4, 20) for i in range(40)}
    hosts |= {
        "giant.example": (40, 400),
        "spam.example": (90, 10),
        "unlucky.example": (2, 1),
        None: (9, 1),
    }
    rows = [
        (0, text, host and f"https://{'WWW.' * (i % 2)}{host}/page{i}")
        for host, (n_failed, n_passed) in hosts.items()
        for i, text in enumerate(
            ["too short"] * n_failed + [generate_text(1)] * n_passed
        )
    ]
    filtered_df = apply_host_rules(
        create_corpus_df(large, rows), extract_domain(col("source"))
    ).filter("kept")
    assert collect_row_counts(filtered_df, "host") == {
        (host,): n_passed
        for host, (_, n_passed) in hosts.items()
        if host != "spam.example"
    }


def test_extracts_registered_domain_from_url(small):
    expected_domains = {
        "https://a.spam.example/x?y=b.c": "spam.example",
        "HTTP://user@B.C.Spam.Example.:8080": "spam.example",
        "spam.example/y@z.example": "spam.example",
        "//www.shop.co.uk#top": "shop.co.uk",
        "docs.someone.github.io": "someone.github.io",
        "http://192.0.2.7/a": "192.0.2.7",
        "http://[2001:db8::1]:80/": "[2001:db8::1]",
        "src3": "src3",
        "": "",
        None: None,
    }
    urls_df = literal_table(
        small, [(url,) for url in expected_domains], "address string"
    )
    assert (
        dict(urls_df.select("address", extract_domain(col("address"))).collect())
        == expected_domains
    )


def test_failure_rates_shrink_toward_method_of_moments_prior(small):
    n_failed, n_docs = np.array(
        [(0, 1), (1, 2), (2, 30), (9, 12), (5, 60), (0, 25), (20, 40)]
    ).T
    rows = [
        (i, "too short" if i < failed else generate_text(1), str(host))
        for host, (failed, size) in enumerate(zip(n_failed, n_docs))
        for i in range(size)
    ]
    rates = n_failed / n_docs
    mean_inverse_size = np.mean(1 / n_docs)
    correlation = (
        rates.var() / (rates.mean() * (1 - rates.mean())) - mean_inverse_size
    ) / (1 - mean_inverse_size)
    strength = 1 / correlation - 1
    actual = sorted(
        collect_row_counts(
            apply_host_rules(create_corpus_df(small, rows), col("source")),
            "host",
            "host_failure_rate",
        )
    )
    assert [rate for _, rate in actual] == pytest.approx(
        (n_failed + strength * rates.mean()) / (n_docs + strength)
    )


def test_fit_prior_recovers_beta_parameters(small):
    rng = np.random.default_rng(0)
    n_docs = rng.integers(1, 40, 5000)
    hosts = zip(rng.binomial(n_docs, rng.beta(2, 8, 5000)).tolist(), n_docs.tolist())
    assert fit_prior(
        literal_table(small, hosts, "n_failed long, n_docs long")
    ) == pytest.approx((2, 8), rel=0.2)


def test_empty_input_returns_no_rows(small):
    assert not apply_host_rules(create_corpus_df(small, []), col("source")).collect()
