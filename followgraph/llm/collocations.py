"""Collocation extraction: word sequences that occur far more often than expected if their parts were independent."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from followgraph import settings
from followgraph.llm.phrase_counts import PhraseCountConfig, count_phrases
from followgraph.llm.support.lookups import LookupTable, settle

# Explode a phrase into a prefix row and a suffix row for each split point.
_PARTS = """inline(flatten(transform(sequence(1, int(n_words) - 1), cut -> array(
    struct(cut AS cut, true AS is_first, substring_index(phrase, ' ', cut) AS part),
    struct(cut AS cut, false AS is_first, substring_index(phrase, ' ', cut - int(n_words)) AS part)))))"""

# Cast to decimal so that products stay exact beyond 64 bits.
_SCORE = """1000 * CAST(count AS decimal(19)) * lang_words DIV (CAST(first_count AS decimal(19)) * rest_count)"""

_LISTS_PER_MERGE = 256


def _split_phrases(phrases: DataFrame) -> DataFrame:
    """Return one row per phrase and split point, with the prefix count, suffix count and language word count.

    The parts of a frequent phrase are also frequent, so every lookup matches. The join key can be skewed, as a single
    word may appear in a large share of the phrases.
    """
    parts = phrases.filter("n_words > 1").selectExpr("lang", "phrase", "count", _PARTS)
    keyed_parts = parts.withColumn("part", concat_ws("\n", "part", "lang"))
    part_counts = phrases.select(
        concat_ws("\n", "phrase", "lang").alias("part"),
        col("count").alias("part_count"),
    )
    part_lookup = part_counts.join(
        keyed_parts.groupBy("part").agg(count("*").alias("uses")), "part"
    )
    parts_with_counts = LookupTable(part_lookup, "part", 2 * octet_length("part")).onto(
        keyed_parts
    )
    splits = parts_with_counts.groupBy("lang", "phrase", "count", "cut").agg(
        expr("max(part_count) FILTER (WHERE is_first) AS first_count"),
        expr("max(part_count) FILTER (WHERE NOT is_first) AS rest_count"),
    )
    lang_totals = phrases.groupBy("lang").agg(
        F.max("count").alias("lang_words"), count("*").alias("uses")
    )
    return LookupTable(lang_totals, "lang", 2 * octet_length("lang")).onto(splits)


def _get_max_extension_counts(phrases: DataFrame) -> DataFrame:
    """Return the highest count of any longer phrase containing each phrase. Checking one-word extensions is enough."""
    subphrases_expr = "explode(array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)))"
    subphrases = phrases.filter("n_words > 2").selectExpr(
        "lang", f"{subphrases_expr} AS phrase", "count"
    )
    return subphrases.groupBy("lang", "phrase").agg(
        F.max("count").alias("longer_count")
    )


def score_collocations(
    docs: DataFrame,
    config: PhraseCountConfig = PhraseCountConfig(),
    subsumption_percent: int = 100,
) -> DataFrame:
    """Return each frequent ``phrase`` of two or more words per ``lang``, with its ``count`` and ``score``.

    The ``score`` is the minimum over all split points (``cut``) of 1000 * observed / expected count, rounded down. The
    expected count assumes an independent prefix and suffix that occur ``first_count`` and ``rest_count`` times in
    ``lang_words`` words. Ties go to the earliest split. A phrase is dropped if a longer phrase contains it and has at
    least ``subsumption_percent`` of its count.

    Tokenization, nulls, very long texts, duplicate rows, extra columns and empty input follow ``count_phrases``.
    """
    phrases = settle(count_phrases(docs, config)).rows
    min_score_split = expr(
        f"min(struct({_SCORE} AS score, cut, first_count, rest_count, lang_words)) AS weakest"
    )
    scored = (
        _split_phrases(phrases)
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("count"), min_score_split)
    )
    with_extensions = scored.join(
        _get_max_extension_counts(phrases), ["lang", "phrase"], "left"
    )
    collocations = with_extensions.filter(
        f"longer_count IS NULL OR 100 * longer_count < {subsumption_percent} * count"
    )
    return collocations.select("lang", "phrase", "count", "weakest.*")


def get_top_collocations(scored: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` rows of ``score_collocations`` per language, with a 1-based ``rank``.

    Ties are broken by count, then by the phrase's byte order. Per-bucket results are merged in a tree reduction, so no
    single task ranks a whole language.
    """
    sort_order = (desc("score"), desc("count"), "phrase")
    n_buckets = settings.shuffle_partitions(scored.sparkSession)
    while True:
        bucket_window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), lit(n_buckets))
        ).orderBy(*sort_order)
        scored = scored.withColumn(
            "rank", row_number().over(bucket_window).cast("bigint")
        ).filter(f"rank <= {top_k}")
        if n_buckets == 1:
            return scored
        n_buckets = ceil(n_buckets / _LISTS_PER_MERGE)
