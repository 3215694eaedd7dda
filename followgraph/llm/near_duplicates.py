"""Near-duplicate clustering: LSH banding generates candidate pairs, which are verified on the full shingle sets.

Buckets are never truncated or expanded into all pairs. Each text is first compared with the leaders (the most central
texts) of its buckets, which resolves most clusters of any size in linear work. Buckets that still span several
clusters are then searched exactly for links between them.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, isnull, struct

from followgraph.llm.kernels.arrays import to_list_array, to_struct_array
from followgraph.llm.kernels.shingles import (
    compute_band_keys,
    build_shingle_sets,
    compute_sketches,
)
from followgraph.llm.linking.bridges import complete_cluster_labels
from followgraph.llm.linking.similarity import (
    SimilarityConfig,
    confirmed,
    label_connected_components,
)
from followgraph.llm.support.columns import (
    WORD_PATTERN,
    digest,
    pack_columns,
    text_or_empty,
    unpack_columns,
    utf8,
)
from followgraph.llm.support.distinct_texts import (
    get_distinct_texts,
    join_first_document,
)
from followgraph.llm.support.lookups import LookupTable, settle
from followgraph.llm.support.tasks import map_blocks
from followgraph.sources.scratch import Saved, compact_partitions

# Each text is first compared with the leaders it shares the most buckets with. The exact search covers the rest.
_LEADERS_PER_TEXT = 3


def _sketch_texts(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
    band_keys = compute_band_keys(
        compute_sketches(shingle_sets, similarity.n_bands * similarity.band_bins),
        similarity.n_bands,
    )
    return to_struct_array(
        size=shingle_sets.sizes,
        keys=to_list_array(
            band_keys[shingle_sets.sizes > 0].ravel(),
            (shingle_sets.sizes > 0) * similarity.n_bands,
        ),
    )


def _get_bucket_members(texts: DataFrame) -> Saved:
    """Return ``(key, text_no, size, pull)`` for buckets with at least two texts.

    ``pull`` is a centrality score: the total size of those buckets that contain the text.
    """
    entries = texts.select(
        "text_no", "features.size", explode("features.keys").alias("key")
    )
    shared_buckets = LookupTable(
        entries.groupBy("key")
        .count()
        .filter("count > 1")
        .withColumn("uses", col("count")),
        "key",
    )
    centrality_expr = "sum(count) OVER (PARTITION BY text_no) AS pull"
    members = settle(
        compact_partitions(
            shared_buckets.onto(entries).selectExpr(
                "key", "text_no", "size", centrality_expr
            ),
            shared_buckets.n_uses,
        )
    )
    shared_buckets.discard()
    return members


def _pair_with_leaders(members: Saved, min_percent: int) -> DataFrame:
    leader = F.max(struct("pull", "text_no", "size")).alias("leader")
    leaders = members.rows.groupBy("key").agg(leader, count("*").alias("uses"))
    members_with_leader = LookupTable(
        compact_partitions(leaders, members.n_rows), "key"
    ).onto(members.rows)
    size_filter = (
        f"100 * least(size, leader.size) >= {min_percent} * greatest(size, leader.size)"
    )
    pairs = (
        members_with_leader.filter(size_filter)
        .selectExpr("text_no AS src", "leader.text_no AS dst")
        .filter("src <> dst")
    )
    rank_expr = "row_number() OVER (PARTITION BY src ORDER BY count DESC, dst) AS place"
    top_pairs = (
        pairs.groupBy("src", "dst")
        .count()
        .selectExpr("*", rank_expr)
        .filter(f"place <= {_LEADERS_PER_TEXT}")
    )
    return top_pairs.selectExpr("src", "dst", "src AS src_label", "dst AS dst_label")


def _cluster_texts(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the distinct texts with their ``n_shingles`` and a cluster ``label`` shared by linked texts."""
    docs = docs.select("doc_id", "text")
    texts = get_distinct_texts(
        docs,
        map_blocks(
            partial(_sketch_texts, similarity),
            "size bigint, keys array<bigint>",
            utf8(),
        ),
    )
    members = _get_bucket_members(texts.rows)
    candidate_texts = texts.rows.join(
        members.rows.select("text_no").distinct(), "text_no"
    )
    candidate_docs = join_first_document(
        candidate_texts.select("text_no", "digest", "first_id"), docs
    )
    bodies = settle(candidate_docs.select("text_no", utf8("row.text").alias("text")))

    links = confirmed(
        _pair_with_leaders(members, similarity.min_percent),
        members.n_rows,
        bodies.rows,
        similarity,
    )
    labels = complete_cluster_labels(
        members, label_connected_components(links), bodies.rows, similarity
    )
    for intermediate in members, bodies, links:
        intermediate.discard()
    return texts.rows.join(labels.rows, "text_no", "left").selectExpr(
        "digest",
        "copies",
        "first_id",
        "features.size AS n_shingles",
        "coalesce(label, text_no) AS label",
    )


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept`` (the row has that id).

    Texts are split on ASCII whitespace, and A-Z are lowercased. A text with fewer words than a shingle counts as one
    shingle. Null or blank texts have no shingles and are never linked. The similarity threshold is inclusive.
    ``component_id`` is null only if every id in the cluster is null. Duplicate rows get identical results. Long texts
    are not truncated. Empty input returns no rows, and existing columns with the same names are overwritten.
    """
    texts = _cluster_texts(docs, similarity)
    clusters = texts.groupBy("label").agg(
        F.min("first_id").alias("group_id"), count("*").alias("uses")
    )
    texts_with_group_id = LookupTable(clusters.filter("uses > 1"), "label").onto(
        texts, "left"
    )
    clusters_by_digest = texts_with_group_id.selectExpr(
        "digest",
        "n_shingles",
        "coalesce(group_id, first_id) AS group_id",
        "copies AS uses",
    )
    rows = LookupTable(clusters_by_digest, "digest").onto(
        pack_columns(docs, digest=digest(utf8()), doc_id=col("doc_id"))
    )
    component_id = expr("IF(n_shingles > 0, group_id, doc_id)")
    return unpack_columns(
        rows,
        "n_shingles",
        component_id=component_id,
        kept=component_id.eqNullSafe(col("doc_id")),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the ``near_duplicate_groups``.

    Exactly one row is kept per cluster, even with duplicate rows or ids. Documents without words are always kept.
    """
    representative = F.min(
        struct(isnull("first_id").alias("lacks_id"), "first_id", "digest")
    ).alias("first")
    representatives = (
        _cluster_texts(docs, similarity)
        .filter("n_shingles > 0")
        .groupBy("label")
        .agg(representative)
    )
    deduplicated = unpack_columns(
        join_first_document(
            representatives.select("first.digest", "first.first_id"), docs
        )
    )
    return deduplicated.union(docs.filter(~text_or_empty().rlike(WORD_PATTERN)))
