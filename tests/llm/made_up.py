"""Synthetic test documents built from random syllables, including deliberate edge cases."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import create_map, lit

_SYLLABLES = "ka", "lo", "mi", "ren", "tu", "sha", "é", "vor", "ni", "ß", "pa", "del"
_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "size",
    "digest",
    "salt",
    "uses",
    "copies",
    "label",
    "rank",
    "order",
    "count",
    "features",
    "spans",
    "Score",
    "kept",
    "slot",
    "shard",
    "n_words",
    "weight",
    "host",
    "licence",
    "tail",
    "a.b",
)


def words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3, 3, 4])))
        for _ in range(n_words)
    ]


def generate_text(seed, n_words=80):
    return " ".join(words(seed, n_words))


def apply_random_edits(text, seed, n_edits):
    rng, tokens = random.Random(seed), text.split(" ")
    for pos in rng.sample(range(len(tokens)), n_edits):
        tokens[pos] = f"x{rng.getrandbits(24)}"
    return " ".join(tokens)


def make_edge_case_rows():
    """Return ``(doc_id, text, source)`` rows with nulls, blank and huge texts, and duplicate rows, IDs and texts."""
    return [
        (-(2**63), None, "a"),
        (2**63 - 1, "", None),
        (-1, " \t\n\x0b\x0c\r", "b"),
        (None, None, None),
        (None, generate_text("no id"), "a"),
        (None, generate_text("no id either"), "b"),
        (-2, "One", "a"),
        (-3, "oNE", "b"),
        (-4, "É é İ 日本語 🙂\x00z\x1f\x85 x_y, (X)-y!", "b"),
        (-5, generate_text("huge", 40_000), "a"),
        *[(-6, generate_text("twice"), "b")] * 2,
        (-7, generate_text("twice"), "a"),
        (-8, generate_text("same id"), "a"),
        (-8, generate_text("same id, other text"), "a"),
        (-9, "echo " * 400, None),
        (-10, "a" * 700, "b"),
    ]


def make_doc_rows(texts, source="a"):
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def create_corpus_df(spark, rows):
    """Create a three-partition DataFrame with extra unhashable, unsortable map columns that use conflicting names."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    extra_columns = (
        create_map(lit("of"), "doc_id").alias(name) for name in CONFLICTING_COLUMN_NAMES
    )
    return (
        spark.createDataFrame(table)
        .repartition(3, "doc_id")
        .select("*", *extra_columns)
    )


def collect_row_counts(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


def binary(texts):
    return pa.array([(text or "").encode() for text in texts], pa.binary())
