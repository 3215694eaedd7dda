"""Jaccard similarity checks for candidate pairs, and connected components of the resulting links."""

from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from followgraph import settings
from followgraph.llm.kernels.shingles import compute_overlaps
from followgraph.llm.support.columns import evaluate_once
from followgraph.llm.support.lookups import settle
from followgraph.llm.support.tasks import map_blocks
from followgraph.operators.components import connected_labels
from followgraph.sources.scratch import Saved, compact_partitions


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``min_percent``.

    A pair with similarity s shares no LSH bucket with probability about (1 - s^band_bins)^n_bands: with the defaults,
    one in 80,000 at 0.8 and one in 10^8 at 0.85. ``small_bucket`` only selects between two exact search strategies.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 48
    band_bins: int = 7
    small_bucket: int = 16


def _are_similar(
    similarity: SimilarityConfig, left: pa.Array, right: pa.Array
) -> pa.Array:
    intersection_sizes, union_sizes = compute_overlaps(
        left, right, similarity.shingle_words
    )
    return pa.array(100 * intersection_sizes >= similarity.min_percent * union_sizes)


def confirmed(
    pairs: DataFrame, at_most: int, bodies: DataFrame, similarity: SimilarityConfig
) -> Saved:
    """Verify candidate pairs and return links between the labels of those that meet the similarity threshold.

    A bucket leader's rows include the text, so Spark can detect the skew and split them.
    """
    # Pairs are small without their text. A fixed partition count and outer joins prevent coalescing and broadcasting.
    joined = pairs.repartition(
        settings.shuffle_partitions(pairs.sparkSession), "src"
    ).distinct()
    for join_key in "src", "dst":
        joined = joined.join(
            bodies.toDF(join_key, f"{join_key}_text"), join_key, "left"
        )
    is_similar = map_blocks(
        partial(_are_similar, similarity), "boolean", col("src_text"), col("dst_text")
    )
    compared = joined.select(
        "src_label", "dst_label", evaluate_once(struct(is_similar.alias("similar")))
    )
    return settle(
        compact_partitions(
            compared.filter("similar").drop("similar").toDF("src", "dst"), at_most
        )
    )


def label_connected_components(*links: Saved) -> Saved:
    """Return ``(text_no, label)`` for each linked text, where ``label`` identifies its connected component."""
    n_links = sum(table.n_rows for table in links)
    edges = reduce(DataFrame.union, [table.rows for table in links])
    return settle(
        compact_partitions(
            connected_labels(edges, n_links).toDF("text_no", "label"), 2 * n_links
        )
    )
