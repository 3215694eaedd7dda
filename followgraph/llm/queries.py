"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

Queries that can be expressed in SQL are followed by a DuckDB reference implementation, which the tests compare against.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from followgraph.llm import tables
from followgraph.llm.collocations import score_collocations, get_top_collocations
from followgraph.llm.decontamination import find_contamination
from followgraph.llm.host_rules import extract_domain, apply_host_rules
from followgraph.llm.language_id import fit_language_id, identify_languages
from followgraph.llm.language_model import fit_language_model, score_texts
from followgraph.llm.licences import scan_licences
from followgraph.llm.mixing import schedule, build_tempered_mixture
from followgraph.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from followgraph.llm.quality import ResampleConfig, fit_log_ratios
from followgraph.llm.repeats import remove_repeats
from followgraph.llm.sharding import assign_shards
from followgraph.llm.support.columns import is_held_out, utf8
from followgraph.llm.toxicity import fit_toxicity, score_toxicity

N_SHARDS = 40
COLLOCATIONS_PER_LANGUAGE = 2000

_LOWERED_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_documents(spark, data_dir).select("doc_id", "text")


def _count(values: Column | str) -> Column:
    return size(values).cast("bigint")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of nearly equal byte size, keeping identical texts together."""
    docs = _load_texts(spark, data_dir).withColumn("text_crc32", crc32(utf8()))
    return assign_shards(docs, N_SHARDS, keep_text=False).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% held-out set."""
    docs = tables.read_documents(spark, data_dir)
    held_out = is_held_out(5)
    model = fit_toxicity(docs, tables.read_labels(spark, data_dir).filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 13-gram, with a count and digest of the matching items."""
    contamination = find_contamination(
        _load_texts(spark, data_dir), tables.read_benchmark(spark, data_dir)
    )
    item_cols = _count("item_ids").alias("n_items"), sha2(
        array_join("item_ids", ","), 256
    ).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated"
    )


BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (FROM documents UNION ALL BY NAME FROM benchmark)),
phrases AS (
    SELECT item_id::VARCHAR AS item_id, least(len(words), 13) AS size,
        array_to_string(words[start : start + 12], ' ') AS phrase
    FROM texts, unnest(generate_series(1, greatest(len(words) - 12, 1))) starts(start)
    WHERE texts.item_id IS NOT NULL AND len(words) > 0),
passages AS (
    SELECT doc_id, size, unnest(generate_series(1, len(words) - size + 1)) AS start,
        unnest([array_to_string(words[s : s + size - 1], ' ') FOR s IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM phrases) WHERE doc_id IS NOT NULL),
hits AS (
    SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM passages JOIN phrases USING (phrase, size))
SELECT doc_id, max(len(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL GROUP BY doc_id
"""


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity threshold of 0.8 on two-word shingles."""
    grouped = near_duplicate_groups(
        _load_texts(spark, data_dir), SimilarityConfig(shingle_words=2)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[s : s + 1], ' ') FOR s IN range(1, greatest(len(words), 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it is sampled, targeting text labelled as high quality."""
    docs = _load_texts(spark, data_dir)
    return ResampleConfig(
        docs,
        fit_log_ratios(docs, tables.read_labels(spark, data_dir).filter("quality = 1")),
    ).verdicts()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 200 bytes and return per-document removal counts and a digest of the remainder."""
    deduplicated = remove_repeats(_load_texts(spark, data_dir), min_bytes=200)
    summary_cols = _count("spans").alias("n_spans"), sha2("kept_bytes", 256).alias(
        "kept_sha256"
    )
    return deduplicated.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it is kept, using its source domain as the host."""
    return apply_host_rules(
        tables.read_documents(spark, data_dir), extract_domain(col("source"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under hidden Markov and unigram models trained on 90% of the corpus."""
    docs = _load_texts(spark, data_dir).withColumn("held_out", is_held_out(10))
    model = fit_language_model(docs.filter("NOT held_out"))
    scored = score_texts(docs, model).withColumn(
        "train_tokens", lit(model.n_tokens).cast("bigint")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences that each document matches or contains, as a comma-separated string."""
    return scan_licences(tables.read_documents(spark, data_dir)).withColumn(
        "licences", array_join("licences", ",")
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a stream where every prefix follows square-root source weights."""
    docs = tables.read_documents(spark, data_dir).select("doc_id", "source")
    return schedule(docs, build_tempered_mixture(docs))


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% held-out set."""
    docs = tables.read_documents(spark, data_dir)
    held_out = is_held_out(4, fold=2)
    predictions = identify_languages(
        _load_texts(spark, data_dir), fit_language_id(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language, with the counts of the phrase, its two parts and all words."""
    top_collocations = get_top_collocations(
        score_collocations(tables.read_documents(spark, data_dir)),
        COLLOCATIONS_PER_LANGUAGE,
    )
    count_cols = "count AS a", "first_count AS l", "rest_count AS r", "lang_words AS n"
    return top_collocations.selectExpr("lang", "rank", "phrase", *count_cols, "score")


PHRASE_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array({_LOWERED_SQL}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents),
occurrences AS (
    SELECT lang, size, unnest([words[s : s + size - 1] FOR s IN range(1, len(words) - size + 2)]) AS words
    FROM pieces, range(1, 6) sizes(size)),
counts AS MATERIALIZED (
    SELECT lang, size, words, array_to_string(words, ' ') AS phrase, count(*) AS f FROM occurrences GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang),
candidates AS MATERIALIZED (FROM counts WHERE size > 1 AND f >= 100),
standing AS (
    SELECT *, unnest(range(1, size)) AS k FROM candidates own WHERE NOT EXISTS (
        FROM candidates longer WHERE longer.lang = own.lang AND longer.size > own.size AND longer.f >= own.f
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' '))),
weakest AS (
    SELECT own.lang, own.phrase, own.f AS a, head.f AS l, rest.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM standing own JOIN totals USING (lang)
    JOIN counts head ON head.lang = own.lang AND head.words = own.words[: k]
    JOIN counts rest ON rest.lang = own.lang AND rest.words = own.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY own.lang, own.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, encode(phrase)) AS rank,
    phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= {COLLOCATIONS_PER_LANGUAGE}
"""
