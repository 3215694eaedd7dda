"""Quality rules for single documents, and verdicts on whole hosts from how often their documents break them.

Everything here runs on built-in functions.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    col,
    concat_ws,
    count_if,
    flatten,
    get,
    ifnull,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    var_pop,
    when,
)

from followgraph.llm.support.columns import (
    WORD_PATTERN,
    let,
    evaluate_once,
    text_or_empty,
)
from followgraph.llm.support.lookups import LookupTable, settle

_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 3

# Labels under which countries let anyone register a name, as in co.uk, and hosting services that do the same.
COUNTRY_REGISTRIES = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)
SHARED_SUFFIXES = (
    "blogspot.com",
    "github.io",
    "gitlab.io",
    "herokuapp.com",
    "netlify.app",
    "pages.dev",
    "wordpress.com",
)

_HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"

# The prior counts as at least and at most so many documents.
_PRIOR_STRENGTH = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """The limits for a document and for a host. The first two are the base rules, which reject a document outright."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (2.0, 12.0)
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """True for a text that is too short or mostly repeats itself."""
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def any_failed(self) -> Column:
        """True for a text that breaks any rule, and so counts against its host."""
        n_words = col("n_words")
        return (
            self.base_failed()
            | (col("n_symbols") > self.max_symbols_per_word * n_words)
            | (col("n_dup_lines") > self.max_dup_line_share * col("n_lines"))
            | ~col("word_chars").between(
                *(length * n_words for length in self.mean_word_length)
            )
        )


class BetaPrior(NamedTuple):
    """What is believed of a host before its own documents are seen, as so many failed and passed ones."""

    failed: float
    passed: float

    def shrunk_rate(self, n_failed: Column, n_docs: Column) -> Column:
        """The posterior mean of a host's failure rate."""
        return (n_failed + self.failed) / (n_docs + self.failed + self.passed)


def extract_domain(
    address: Column, shared_suffixes: Sequence[str] = SHARED_SUFFIXES
) -> Column:
    """The lower-case domain that someone has registered, from a URL with or without its scheme.

    That is one label more than the top-level domain, a country's registry or one of the ``shared_suffixes``, so a farm
    of subdomains is judged as one. An IP address and a name without dots stay as they are.
    """
    host = rtrim(regexp_extract(lower(address), _HOST, 1), lit(". "))
    suffixes = [
        *map(re.escape, shared_suffixes),
        rf"(?:{'|'.join(COUNTRY_REGISTRIES)})\.[a-z]{{2}}",
        r"\p{L}[^.]*",
    ]
    registered = regexp_extract(
        host, rf"(?:^|\.)([^.]++\.(?:{'|'.join(suffixes)}))$", 1
    )
    return when(registered != "", registered).otherwise(host)


def _count_repeated_words(words: Column) -> Column:
    """Sort the windows of a text, so that equal ones are neighbors, and count the places that those cover."""

    def window(start: Column) -> Column:
        content = concat_ws(
            " ", *(words[start + step] for step in range(_WINDOW_WORDS))
        )
        return struct(content.alias("content"), start.alias("start"))

    def repeated(windows: Column) -> Column:
        def has_twin(one: Column, at: Column) -> Column:
            return one["content"].isin(
                get(windows, at - 1)["content"], get(windows, at + 1)["content"]
            )

        return F.filter(windows, has_twin)["start"]

    starts = let(
        sort_array(transform(sequence(lit(0), size(words) - _WINDOW_WORDS), window)),
        repeated,
    )
    places = flatten(
        transform(starts, lambda start: sequence(start, start + _WINDOW_WORDS - 1))
    )
    return when(size(words) > _WINDOW_WORDS, size(array_distinct(places))).otherwise(0)


def text_statistics(text: Column) -> Column:
    """A struct of the counts that the rules look at, all 0 for a null text."""
    text = text_or_empty(text)

    def counted(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        all_words, lambda words: let(worded_lines, lambda lines: counted(words, lines))
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta distribution to the hosts' ``n_failed`` out of ``n_docs``, by the method of moments.

    Hosts count alike, so a giant one does not become the prior. The spread that chance alone gives to the rates of
    small hosts is taken off first.
    """
    rate = col("n_failed") / col("n_docs")
    moments = hosts.agg(avg(rate), var_pop(rate), avg(1 / col("n_docs"))).first()
    mean, variance, by_chance = (moment or 0.0 for moment in moments)
    weakest, strongest = _PRIOR_STRENGTH
    spread = mean * (1 - mean)
    excess = variance - spread * by_chance
    strength = (
        min(max((spread - variance) / excess, weakest), strongest)
        if excess > 1e-12
        else strongest
    )
    return BetaPrior(mean * strength, (1 - mean) * strength)


def apply_host_rules(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """A row per document: ``doc_id``, ``host``, its ``text_statistics`` and the verdicts.

    ``host_failure_rate`` is the share of the host's documents with ``any_failed``, shrunk towards what is usual among
    hosts, so that a few bad pages do not condemn a small one. ``kept`` means that the document has not ``base_failed``
    and that its ``host_passed``.

    A null or empty text has no words and fails. A document with a null host is judged by the base rules alone. A rate
    equal to the limit passes. Repeated rows all count and are all returned. A very long text is counted whole, and
    as one document of its host. Other columns are ignored, and an empty table gives no rows.
    """
    counted = docs.select(
        "doc_id",
        host.cast("string").alias("host"),
        evaluate_once(text_statistics(col("text"))),
    )
    measured = settle(
        counted.withColumns(
            {"base_failed": rules.base_failed(), "any_failed": rules.any_failed()}
        )
    ).rows
    hosted = measured.filter("host IS NOT NULL")
    hosts = settle(
        hosted.groupBy("host").agg(
            F.count("*").alias("n_docs"), count_if("any_failed").alias("n_failed")
        )
    )
    rate = fit_prior(hosts.rows).shrunk_rate(col("n_failed"), col("n_docs"))
    rated = hosts.rows.select(
        "host", rate.alias("host_failure_rate"), col("n_docs").alias("uses")
    )
    joined = LookupTable(rated, "host", 2 * octet_length("host")).onto(hosted)
    hosts.discard()

    everyone = joined.unionByName(
        measured.filter("host IS NULL"), allowMissingColumns=True
    )
    host_passed = ifnull(
        col("host_failure_rate") <= rules.max_host_failure_rate, lit(True)
    )
    kept = host_passed & ~col("base_failed")
    return everyone.select(
        *measured.columns,
        "host_failure_rate",
        host_passed.alias("host_passed"),
        kept.alias("kept"),
    )
