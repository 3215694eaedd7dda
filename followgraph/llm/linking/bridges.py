"""Find the links that were missed by comparing texts only with their bucket leaders.

Only pairs from different clusters can change the result. Small buckets generate those pairs directly. Large buckets go
through a prefix filter (Xiao, Wang, Lin and Yu, 2008), which prunes a pair only if it cannot reach the threshold. Texts
that still share a hot key are compared in blocks. If that needs many blocks, each text is first compared with its top
few candidates. Most texts then merge into a large cluster and need no comparison with its other members.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, inline, lit, struct

from followgraph import settings
from followgraph.llm.kernels.arrays import to_list_array, concat_ranges, to_struct_array
from followgraph.llm.kernels.shingles import select_rarest_shingles, build_shingle_sets
from followgraph.llm.linking.crowds import Crowds
from followgraph.llm.linking.similarity import (
    SimilarityConfig,
    confirmed,
    label_connected_components,
)
from followgraph.llm.support.lookups import LookupTable, settle
from followgraph.llm.support.tasks import map_blocks, sum_over_blocks
from followgraph.sources.scratch import Saved, compact_partitions

_FREQUENCY_BUCKETS = 1 << 20

# Above _FEW_BLOCKS blocks, each pass checks a limited number of candidates per outsider (a text outside its key's
# largest cluster). Outsiders still unresolved after the last pass are compared with every text under their hot keys.
_FEW_BLOCKS = 64
_PARTNERS_PER_PASS = 4, 16, 64


def _count_shingles(similarity: SimilarityConfig, texts: pa.Array) -> np.ndarray:
    buckets = (
        build_shingle_sets(texts, similarity.shingle_words).hashes % _FREQUENCY_BUCKETS
    )
    return np.bincount(buckets.view(np.int64), minlength=_FREQUENCY_BUCKETS)


def _compute_prefixes(
    similarity: SimilarityConfig, frequencies: np.ndarray, texts: pa.Array
) -> pa.Array:
    """Return each text's prefix: the shingles that could be the rarest one it shares with a similar text.

    Each shingle's ``reach`` is the maximum size of the similar text in that case.
    """
    shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
    min_percent = similarity.min_percent
    prefix_lengths = shingle_sets.sizes * (100 - min_percent) // 100 + 1
    sizes = np.repeat(shingle_sets.sizes, prefix_lengths)
    max_match_sizes = (sizes - concat_ranges(0, prefix_lengths)) * (
        100 + min_percent
    ) // min_percent - sizes
    return to_list_array(
        to_struct_array(
            key=select_rarest_shingles(shingle_sets, frequencies, prefix_lengths),
            reach=max_match_sizes,
        ),
        prefix_lengths,
    )


def _build_prefix_index(
    members: Saved, labels: DataFrame, bodies: DataFrame, similarity: SimilarityConfig
) -> Saved:
    """Build a ``(key, text_no, label, size, reach)`` index in which both texts of every missing link share a key.

    Under a given key, a text can only link to texts whose size is at most its ``reach``. A pair in a small bucket
    can be skipped if both texts also have prefix entries (``has_prefix``).
    """
    labelled = members.rows.join(labels, "text_no", "left").withColumn(
        "label", coalesce("label", "text_no")
    )
    bucket_stats = labelled.groupBy("key").agg(
        expr("count(*) AS uses"), expr("min(label) < max(label) AS is_mixed")
    )
    mixed_buckets = bucket_stats.filter("is_mixed").selectExpr(
        "key", "uses", f"uses > {similarity.small_bucket} AS is_crowded"
    )
    mixed_members = LookupTable(
        compact_partitions(mixed_buckets, members.n_rows), "key"
    ).onto(labelled)
    unresolved = settle(
        compact_partitions(mixed_members, members.n_rows),
        any_crowded=F.max("is_crowded"),
    )
    text_columns = "text_no", "label", "size"
    max_size_expr = f"size * 100 DIV {similarity.min_percent} AS reach"
    flagged = unresolved.rows.selectExpr(
        "*", "bool_or(is_crowded) OVER (PARTITION BY text_no) AS has_prefix"
    )
    entries = flagged.filter("NOT is_crowded").selectExpr(
        *text_columns, "key", max_size_expr, "has_prefix"
    )
    if unresolved.measures["any_crowded"]:
        hot_key_texts = (
            unresolved.rows.filter("is_crowded")
            .select(*text_columns)
            .distinct()
            .join(bodies, "text_no")
        )
        repartitioned = settle(
            hot_key_texts.repartition(
                settings.shuffle_partitions(bodies.sparkSession), "text_no"
            )
        ).rows
        frequencies = sum_over_blocks(
            repartitioned.select("text"),
            partial(_count_shingles, similarity),
            _FREQUENCY_BUCKETS,
        )
        kernel = partial(_compute_prefixes, similarity, frequencies.astype(np.float32))
        prefixes = map_blocks(
            kernel, "array<struct<key: bigint, reach: bigint>>", col("text")
        )
        entries = entries.unionByName(
            repartitioned.select(
                *text_columns, inline(prefixes), lit(False).alias("has_prefix")
            )
        )
    return settle(entries)


def _filter_active_entries(entries: Saved, similarity: SimilarityConfig) -> Saved:
    """Keep the entries that can still produce a link. Every such link has an end outside its key's largest cluster."""
    cluster_stats = entries.rows.groupBy("key", "label").agg(
        expr("count(*) AS n"), expr("min(size) AS size")
    )
    key_stats = cluster_stats.groupBy("key").agg(
        expr("max(struct(n, label)) AS main"),
        expr("min(size) AS least_size"),
        expr("sum(n) AS uses"),
    )
    mixed_keys = LookupTable(
        compact_partitions(
            key_stats.filter("main.n < uses").withColumn("n_texts", col("uses")),
            entries.n_rows,
        ),
        "key",
    )
    flag_exprs = (
        "label <> main.label AS is_outsider",
        f"n_texts > {similarity.small_bucket} AS is_crowded",
    )
    size_filtered = (
        mixed_keys.onto(entries.rows)
        .filter("reach >= least_size")
        .selectExpr("*", *flag_exprs)
    )
    active_entries = settle(
        compact_partitions(size_filtered, mixed_keys.n_uses),
        any_crowded=expr("bool_or(is_crowded AND is_outsider)"),
    )
    entries.discard()
    return active_entries


def _generate_small_key_pairs(active_entries: Saved) -> DataFrame:
    small_key_entries = active_entries.rows.filter("NOT is_crowded").select(
        "key", struct("text_no", "label", "size", "reach", "has_prefix")
    )
    self_joined = small_key_entries.toDF("key", "one").join(
        small_key_entries.toDF("key", "other"), "key"
    )
    non_prefix_pairs = self_joined.filter("NOT (one.has_prefix AND other.has_prefix)")
    pairs = non_prefix_pairs.filter(
        "one.label < other.label AND one.size <= other.reach AND other.size <= one.reach"
    )
    pair_exprs = (
        "one.text_no AS src",
        "other.text_no AS dst",
        "one.label AS src_label",
        "other.label AS dst_label",
    )
    return pairs.selectExpr(*pair_exprs)


def _get_unresolved_entries(
    active_entries: Saved, candidates: Saved, labels: Saved
) -> Saved:
    """Return the hot-key entries with updated labels, excluding outsiders whose candidates have all been checked."""
    pending_texts = candidates.rows.filter("is_surplus").selectExpr(
        "src AS text_no", "is_surplus"
    )
    remaining = (
        active_entries.rows.filter("is_crowded")
        .join(pending_texts, "text_no", "left")
        .filter("is_surplus OR NOT is_outsider")
    )
    relabelled = remaining.drop("label").join(labels.rows, "text_no", "left")
    output_exprs = (
        "key",
        "text_no",
        "coalesce(label, text_no) AS label",
        "size",
        "reach",
        "has_prefix",
    )
    return settle(
        compact_partitions(relabelled.selectExpr(*output_exprs), active_entries.n_rows)
    )


def _merge_linked_labels(labels: Saved, new_links: list[Saved]) -> Saved:
    cluster_sizes = labels.rows.groupBy("label").agg(count("*").alias("uses"))
    components = label_connected_components(*new_links)
    label_mapping = LookupTable(
        compact_partitions(
            components.rows.toDF("label", "merged").join(cluster_sizes, "label"),
            components.n_rows,
        ),
        "label",
    )
    relabelled = label_mapping.onto(labels.rows, "left").selectExpr(
        "text_no", "coalesce(merged, label) AS label"
    )
    newly_labelled = components.rows.join(labels.rows, "text_no", "left_anti")
    return settle(
        compact_partitions(
            relabelled.union(newly_labelled), labels.n_rows + components.n_rows
        )
    )


def complete_cluster_labels(
    members: Saved, labels: Saved, bodies: DataFrame, similarity: SimilarityConfig
) -> Saved:
    """Merge clusters until all similar texts that share a bucket have the same label. Return ``(text_no, label)``."""
    entries = _build_prefix_index(members, labels.rows, bodies, similarity)
    candidate_limits = iter(_PARTNERS_PER_PASS)
    while entries.n_rows:
        active_entries = _filter_active_entries(entries, similarity)
        pairs, link_tables, candidates = (
            _generate_small_key_pairs(active_entries),
            [],
            None,
        )
        if active_entries.measures["any_crowded"]:
            hot_key_matcher = Crowds(
                active_entries.rows.filter("is_crowded"),
                active_entries.n_rows,
                bodies,
                similarity,
            )
            if hot_key_matcher.n_blocks > _FEW_BLOCKS and (
                per_text := next(candidate_limits, 0)
            ):
                candidates = hot_key_matcher.proposals(per_text)
                pairs = pairs.unionByName(
                    candidates.rows.filter("NOT is_surplus").drop("is_surplus")
                )
            else:
                link_tables.append(hot_key_matcher.links())
        link_tables.append(
            confirmed(
                pairs,
                similarity.small_bucket * active_entries.n_rows,
                bodies,
                similarity,
            )
        )
        if new_links := [links for links in link_tables if links.n_rows]:
            labels = _merge_linked_labels(labels, new_links)
        if not (candidates and candidates.measures["any_surplus"]):
            break
        entries = _get_unresolved_entries(active_entries, candidates, labels)
    return labels
