"""Column expressions for documents."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The ISO 639 code for an undetermined language.
UNDETERMINED_LANG = "und"

_DIGEST_BYTES = 16


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def utf8(text: Column | str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def digest(value: Column | str) -> Column:
    """Return the first 128 bits of the value's SHA-256 hash, for use in equality comparisons."""
    return substring(unhex(sha2(value, 256)), 1, _DIGEST_BYTES)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for each element of an array."""
    return transform(array(value), body)[0]


def evaluate_once(struct_col: Column) -> Column:
    """Expand an expensive struct into columns, using a generator so that predicate pushdown cannot re-evaluate it."""
    return inline(array(struct_col))


def is_held_out(n_folds: int, fold: int = 0) -> Column:
    """Flag rows excluded from training: ``doc_id`` is null, or its CRC-32 modulo ``n_folds`` equals ``fold``."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(True))


def pack_columns(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``working_cols``."""
    return docs.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in working_cols.items()),
    )


def unpack_columns(packed_df: DataFrame, *names: str, **results: Column) -> DataFrame:
    """Restore the columns nested by ``pack_columns`` and append the results, replacing columns of the same name."""
    results = {name: col(name) for name in names} | results
    temp_aliases = {f"result_{uuid4().hex}": name for name in results}
    computed = packed_df.select(
        "row", *(results[name].alias(alias) for alias, name in temp_aliases.items())
    )
    return (
        computed.select("row.*", *temp_aliases)
        .drop(*results)
        .withColumnsRenamed(temp_aliases)
    )
