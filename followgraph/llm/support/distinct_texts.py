"""Exact deduplication, so that each text counts once regardless of how many documents contain it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    first,
    lit,
    monotonically_increasing_id,
)

from followgraph.llm.support.columns import digest, pack_columns, utf8
from followgraph.llm.support.lookups import LookupTable, settle
from followgraph.sources.scratch import Saved


def get_distinct_texts(docs: DataFrame, features: Column) -> Saved:
    """Return one row per text, with ``digest``, a unique ``text_no``, ``copies``, ``first_id`` and ``features``.

    The features are computed during the scan, so no text is shuffled.
    """
    doc_features = docs.select(
        digest(utf8()).alias("digest"), "doc_id", features.alias("features")
    )
    texts = doc_features.groupBy("digest").agg(
        count("*").alias("copies"),
        F.min("doc_id").alias("first_id"),
        first("features").alias("features"),
    )
    return settle(texts.withColumn("text_no", monotonically_increasing_id()))


def join_first_document(
    texts: DataFrame, docs: DataFrame, extra_bytes: Column | int = 0
) -> DataFrame:
    """Replace ``digest`` and ``first_id`` in rows from ``get_distinct_texts`` with the matching document as ``row``.

    The join matches only the duplicate with the lowest id, so a heavily duplicated text does not become a hot key.
    """

    def build_join_key(text_digest: Column, id_col: str) -> Column:
        return concat(text_digest, utf8(col(id_col).cast("string")))

    keyed_texts = texts.withColumns(
        {"address": build_join_key(col("digest"), "first_id"), "uses": lit(1)}
    )
    lookup = LookupTable(keyed_texts.drop("digest", "first_id"), "address", extra_bytes)
    keyed_docs = pack_columns(docs, address=build_join_key(digest(utf8()), "doc_id"))
    return lookup.onto(keyed_docs).dropDuplicates(["address"]).drop("address")
