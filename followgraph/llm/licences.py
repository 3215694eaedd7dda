"""Licence detection by the digest of the canonical text, using only built-in Spark functions.

Canonicalisation follows the SPDX matching guidelines: it ignores case, whitespace, punctuation, list markers,
copyright notices, the holder's name and equivalent spellings. Any other difference is treated as a different
licence.

Both full texts and passages (consecutive whole lines with the prefix and length of a known licence) are matched.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from followgraph import settings
from followgraph.llm.licence_texts import DIGESTS, iter_builtin_texts
from followgraph.llm.support.columns import let, evaluate_once, text_or_empty
from followgraph.llm.support.lookups import settle
from followgraph.scaling.copies import expand_copies
from followgraph.sources.tables import literal_table

# Maps each spelling variant to its canonical spelling.
CANONICAL_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Words that follow "copyright" within licence terms and must not be mistaken for a holder's name.
NON_HOLDER_WORDS = (
    "and",
    "disclaimer",
    "holders?",
    "in",
    "interest",
    "is",
    "laws?",
    "license",
    "notices?",
    "of",
    "on",
    "or",
    "owners?",
    "permission",
    "statements?",
    "the library",
    "the software",
    "to",
)

# Words that introduce or restrict licence terms. A copyright notice ends before them, even mid-line.
LICENCE_TERM_KEYWORDS = (
    "distributed",
    "everyone",
    "licensed",
    "must",
    "not",
    "only",
    "permission",
    "redistribution",
    "released",
    "spdx",
    "this",
    "use",
    "you",
)

# The (before, after) phrases that surround a holder's name in licence terms.
HOLDER_DELIMITERS = (
    ("neither the name", "nor the names"),
    ("software is provided by", "as is"),
    ("in no event shall", "be liable"),
)

# Limit on the distinct (prefix, length) pairs of the known licences, since every task holds them in memory.
MAX_PREFIX_LENGTH_PAIRS = 100_000

_MARKED_COPYRIGHT = r"copyright:? *(?:\(c\)|©|[\[<{]|\d{4})|\(c\) *\d{4}|©"
_UNMARKED_COPYRIGHT = rf"^[ \t#*/;%>-]*+copyright:? ++(?!(?:{'|'.join(NON_HOLDER_WORDS)})\b|the\s*$)(?=\p{{L}})"
_HOLDER = rf"(?:.{{0,200}}?(?=\b(?:{'|'.join(LICENCE_TERM_KEYWORDS)})\b|$)|[^.\n]{{0,200}}\.)?"
_COPYRIGHT_NOTICE = rf"(?:{_MARKED_COPYRIGHT}|{_UNMARKED_COPYRIGHT}){_HOLDER}(?:\n[^\w©]*+all rights reserved\W*?$)?"

# A number counts as a list marker if it follows a sentence end or a blank line, regardless of line wrapping.
_LIST_MARKER = r"\d\d?[.)](?=\s)(?<=(?:[.:;]\s|\n\W{0,8}\n)\W{0,40}\d\d?[.)])"

_PREFIX_CHARS = 12
_DIGEST_SCHEMA = "licence string, opening string, n_chars int, digest string"
_KNOWN_ENTRY_BYTES = 320


def load_builtin_licences(spark: SparkSession) -> DataFrame:
    """Return the canonical digests of common licences, their headers and the notices that reference them."""
    texts = literal_table(spark, iter_builtin_texts(), "licence string, text string")
    return compute_canonical_digests(texts).union(
        literal_table(spark, DIGESTS, _DIGEST_SCHEMA)
    )


def read_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``(licence, text)`` rows from a folder with one file per licence, such as ``MIT.txt``."""
    licence_name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(folder, wholetext=True).select(
        licence_name.alias("licence"), col("value").alias("text")
    )


def _strip_holders(terms: Column) -> Column:
    """Remove holder names. Only terms with a liability disclaimer contain them, so most texts skip the regexes."""
    stripped = terms
    for delimiters in HOLDER_DELIMITERS:
        before, after = (phrase.replace(" ", r"\W++") for phrase in delimiters)
        stripped = regexp_replace(
            stripped, rf"({before})\W++(?:\w++\W++){{1,20}}?({after})\b", "$1 $2"
        )
    return when(terms.contains("liable"), stripped).otherwise(terms)


def _normalise_lines(text: Column) -> Column:
    """Return the non-empty lines as lowercase letters and digits, without copyright notices or list markers."""
    normalised = lower(text_or_empty(text))
    for variant, canonical in CANONICAL_SPELLINGS.items():
        normalised = replace(normalised, lit(variant), lit(canonical))
    terms = regexp_replace(normalised, f"(?md){_COPYRIGHT_NOTICE}|{_LIST_MARKER}", "")
    alphanumeric = regexp_replace(let(terms, _strip_holders), r"[^\p{L}\p{N}\n]+", "")
    return array_remove(
        split(
            regexp_replace(alphanumeric, r"copyright(\n*)owner", "copyright$1holder"),
            "\n",
        ),
        "",
    )


def _hash_lines(lines: Column) -> Column:
    return sha2(array_join(lines, ""), 256)


def compute_canonical_digests(licences: DataFrame) -> DataFrame:
    """Canonicalise each ``(licence, text)`` row and return its prefix (``opening``), ``n_chars`` and ``digest``."""
    canonical = array_join(_normalise_lines(col("text")), "").alias("canonical")
    digests = licences.select(
        col("licence").cast("string"), evaluate_once(struct(canonical))
    ).selectExpr(
        "licence",
        f"left(canonical, {_PREFIX_CHARS}) AS opening",
        "length(canonical) AS n_chars",
        "sha2(canonical, 256) AS digest",
    )
    return digests.filter("licence IS NOT NULL AND n_chars > 0")


def _collect_lengths_by_prefix(known_digests: DataFrame) -> dict[str, list[int]]:
    """Collect the lengths of the known licence texts to the driver, keyed by prefix."""
    pairs = (
        known_digests.select("opening", "n_chars")
        .distinct()
        .take(MAX_PREFIX_LENGTH_PAIRS + 1)
    )
    lengths_by_prefix = {}
    if len(pairs) > MAX_PREFIX_LENGTH_PAIRS:
        raise ValueError(
            f"The known licences have more than {MAX_PREFIX_LENGTH_PAIRS} shapes; scan for them in portions."
        )
    for prefix, n_chars in sorted(pairs):
        lengths_by_prefix.setdefault(prefix, []).append(n_chars)
    return lengths_by_prefix


def _power_of_two_strides(values: Column) -> Column:
    """Return the powers of two up to the size of a non-empty array, in descending order."""
    exponents = sequence(length(F.bin(size(values))) - 1, lit(0), lit(-1))
    return transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )


def _line_offsets(lines: Column) -> Column:
    """Return each line's start offset followed by the total length, using a prefix sum (Hillis and Steele, 1986)."""

    def scan_step(totals: Column, stride: Column) -> Column:
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )

    return aggregate(
        _power_of_two_strides(lines),
        concat(array(lit(0)), transform(lines, length)),
        scan_step,
    )


def _binary_search(offsets: Column, target: Column) -> Column:
    """Return the index of ``target`` in ``offsets``, or null if absent. The offsets must ascend from 0."""

    def search_step(i: Column, stride: Column) -> Column:
        return when(get(offsets, i + stride) <= target, i + stride).otherwise(i)

    return let(
        aggregate(_power_of_two_strides(offsets), lit(0), search_step),
        lambda i: when(offsets[i] == target, i),
    )


def _passage_digests(lines: Column, lengths_by_prefix: dict[str, list[int]]) -> Column:
    """Return the digest of each span of whole lines whose prefix and length match a known licence text.

    Lines are accessed by index because ``slice`` inside a lambda copies the whole array on every call.
    """
    map_entries = (
        f"'{prefix}', array({', '.join(map(str, lengths))})"
        for prefix, lengths in lengths_by_prefix.items()
    )
    lengths_map = expr(f"map({', '.join(map_entries)})").cast("map<string, array<int>>")

    def get_prefix(line: Column, i: Column) -> Column:
        joined_lines = concat_ws(
            "", *(get(lines, i + step) for step in range(_PREFIX_CHARS))
        )
        return substring(
            when(length(line) < _PREFIX_CHARS, joined_lines).otherwise(line),
            1,
            _PREFIX_CHARS,
        )

    def hash_passages_from(offsets: Column, start: Column) -> Column:
        def hash_passage(stop: Column) -> Column:
            return _hash_lines(transform(sequence(start, stop - 1), lambda i: lines[i]))

        lengths = lengths_map[get_prefix(lines[start], start)]
        stops = transform(
            lengths, lambda n_chars: _binary_search(offsets, offsets[start] + n_chars)
        )
        return transform(array_compact(stops), hash_passage)

    def hash_all_passages(starts: Column) -> Column:
        digests = let(
            _line_offsets(lines),
            lambda offsets: transform(
                starts, lambda start: hash_passages_from(offsets, start)
            ),
        )
        return when(size(starts) > 0, flatten(digests)).otherwise(array())

    candidate_starts = transform(
        lines,
        lambda line, i: when(get_prefix(line, i).isin(list(lengths_by_prefix)), i),
    )
    return let(array_compact(candidate_starts), hash_all_passages)


def scan_licences(docs: DataFrame, licences: DataFrame | None = None) -> DataFrame:
    """Return one row per document with ``doc_id``, the ``canonical_sha256`` of its full text and the licences found.

    ``text_licence`` is the licence that matches the full text. Since licences are usually embedded in prose or placed
    above code, the sorted ``licences`` column also includes those of at least twelve canonical characters that match
    consecutive lines. ``has_licence`` is true if any licence matched. The ``licences`` argument takes ``(licence,
    text)`` rows or the output of ``compute_canonical_digests``, and defaults to ``load_builtin_licences``.

    Null or empty texts never match, nor do known licences with a null field or no alphanumeric characters. Long texts
    are not truncated. If several licences share a canonical text, the name that sorts first is used. Duplicate rows
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    licences = (
        load_builtin_licences(docs.sparkSession) if licences is None else licences
    )
    licence_digests = (
        compute_canonical_digests(licences) if "text" in licences.columns else licences
    )
    known = settle(
        licence_digests.groupBy("digest", "opening", "n_chars").agg(
            F.min("licence").alias("licence")
        )
    )
    can_broadcast = known.n_rows * _KNOWN_ENTRY_BYTES < settings.broadcast_bytes(
        docs.sparkSession
    )
    lengths_by_prefix = _collect_lengths_by_prefix(known.rows)
    licence_lookup = known.rows.select("digest", "licence").hint(
        "broadcast" if can_broadcast else "shuffle_hash"
    )

    def hash_text_and_passages(lines: Column) -> Column:
        return array_distinct(
            concat(
                array(_hash_lines(lines)), _passage_digests(lines, lengths_by_prefix)
            )
        )

    exploded_digests = posexplode(
        let(_normalise_lines(col("text")), hash_text_and_passages)
    ).alias("unit_no", "digest")
    # The hash only needs to distinguish texts with the same doc_id.
    units = docs.select("doc_id", "text", xxhash64("text").alias("variant")).select(
        "doc_id", "variant", exploded_digests
    )
    digests = units.withColumn("is_whole", col("unit_no") == 0)
    whole_or_matched = digests.join(licence_lookup, "digest", "left").filter(
        "is_whole OR licence IS NOT NULL"
    )
    doc_licences = whole_or_matched.groupBy("doc_id", "variant").agg(
        expr("max(digest) FILTER (WHERE is_whole) AS canonical_sha256"),
        expr("max(licence) FILTER (WHERE is_whole) AS text_licence"),
        expr("sort_array(collect_set(licence)) AS licences"),
        expr("count(licence) > 0 AS has_licence"),
        expr("count_if(is_whole) AS copies"),
    )
    return expand_copies(doc_licences.drop("variant"))
