"""Blocked similarity join for hot keys, which finds links without materialising all pairs.

An outsider is a text outside its key's largest cluster. Outsiders with the same minimum key form a comparison group
(``party``), which is compared with every text under any of its members' keys. With few blocks, the texts are compared
directly. With many, as for pages generated from one template, compact bitmaps are compared instead. These prune nearly
all pairs with no false negatives, and only each outsider's top few candidates are verified against the texts.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, expr, size

from followgraph import settings
from followgraph.llm.kernels.bitmaps import (
    find_top_candidate_pairs,
    build_parity_bitmaps,
)
from followgraph.llm.kernels.shingles import (
    compute_overlap_matrices,
    build_shingle_sets,
)
from followgraph.llm.linking.similarity import SimilarityConfig
from followgraph.llm.support.lookups import LookupTable, settle
from followgraph.llm.support.tasks import map_blocks
from followgraph.sources.scratch import Saved, compact_partitions

# Approximate shingles per side of a block, for texts and for bitmaps, and the minimum counted for each text.
_TEXT_STRIP = 1 << 17
_BITMAP_STRIP = 1 << 21
_LEAST_SHINGLES = 128

_OF_TEXT = "party", "text_no", "label", "size"
_PROPOSED = "src bigint, dst bigint, src_label bigint, dst_label bigint, doubt double"


def _split_left_right(block: pa.Table) -> list[pa.Table]:
    return [
        block.filter(pc.field("is_left") == is_left).sort_by("text_no")
        for is_left in (True, False)
    ]


def _find_links_in_block(similarity: SimilarityConfig, block: pa.Table) -> pa.Table:
    left, right = _split_left_right(block)
    texts = (side["body"].combine_chunks() for side in (left, right))
    intersection_sizes, union_sizes = compute_overlap_matrices(
        *texts, similarity.shingle_words
    )
    left_indices, right_indices = np.nonzero(
        100 * intersection_sizes >= similarity.min_percent * union_sizes
    )
    links = pa.table(
        {
            "src": left["label"].take(left_indices),
            "dst": right["label"].take(right_indices),
        }
    )
    return (
        links.filter(pc.field("src") != pc.field("dst"))
        .group_by(["src", "dst"])
        .aggregate([])
    )


def _find_candidates_in_block(
    similarity: SimilarityConfig, per_text: int, block: pa.Table
) -> pa.Table:
    (left, right), empty_indices = _split_left_right(block), np.empty(0, np.int64)
    candidates = find_top_candidate_pairs(left, right, similarity.min_percent, per_text)
    left_indices, right_indices, distances = map(
        np.concatenate, zip((empty_indices, empty_indices, np.empty(0)), *candidates)
    )
    src = left.drop("body").take(left_indices)
    dst = right.drop("body").take(right_indices)
    pair_columns = {
        "src": src["text_no"],
        "dst": dst["text_no"],
        "src_label": src["label"],
        "dst_label": dst["label"],
    }
    return pa.table(pair_columns | {"doubt": distances})


class Crowds:
    """Comparison groups built from hot-key ``entries``. ``n_blocks`` is how many blocks ``links`` would compare."""

    def __init__(
        self,
        entries: DataFrame,
        at_most: int,
        bodies: DataFrame,
        similarity: SimilarityConfig,
    ):
        self._bodies = bodies
        self._similarity = similarity
        outsiders = entries.filter("is_outsider").selectExpr(
            "*", "min(key) OVER (PARTITION BY text_no) AS party"
        )
        groups_by_key = outsiders.groupBy("key").agg(
            collect_set("party").alias("parties"), F.max("n_texts").alias("uses")
        )
        group_lookup = LookupTable(
            compact_partitions(groups_by_key, at_most), "key", 8 * size("parties")
        )
        right_entries = group_lookup.onto(entries).withColumn(
            "party", explode("parties")
        )
        sides = outsiders.selectExpr(*_OF_TEXT, "true AS is_left").union(
            right_entries.selectExpr(*_OF_TEXT, "false")
        )
        self._sides = settle(sides.distinct())
        self._of_texts, self.n_blocks = self._strips(_TEXT_STRIP)

    def _strips(self, shingles_per_chunk: int) -> tuple[LookupTable, int]:
        """Return each group's left and right chunk counts, and the total number of blocks (left-right chunk pairs)."""
        n_chunks_template = f"ceil(sum(IF({{}}, greatest(size, {_LEAST_SHINGLES}), 0)) / {shingles_per_chunk})"
        group_stats = self._sides.rows.groupBy("party").agg(
            expr(n_chunks_template.format("is_left")).alias("n_left"),
            expr(n_chunks_template.format("NOT is_left")).alias("n_right"),
            count("*").alias("uses"),
        )
        chunk_counts = LookupTable(
            compact_partitions(group_stats, self._sides.n_rows), "party"
        )
        return (
            chunk_counts,
            chunk_counts.rows.selectExpr("sum(n_left * n_right)").first()[0],
        )

    def _in_blocks(
        self,
        chunk_counts: LookupTable,
        n_blocks: int,
        bodies: DataFrame,
        kernel: Callable,
        schema: str,
    ) -> DataFrame:
        replicated = (
            chunk_counts.onto(self._sides.rows)
            .join(bodies.toDF("text_no", "body"), "text_no")
            .selectExpr(
                "*",
                "pmod(hash(text_no), IF(is_left, n_left, n_right)) AS own",
                "explode(sequence(0, IF(is_left, n_right, n_left) - 1)) AS other",
            )
        )
        block_expr = (
            "IF(is_left, own * n_right + other, other * n_right + own) AS block"
        )
        n_tasks = min(2 * n_blocks, settings.max_splits(bodies.sparkSession))
        repartitioned = replicated.selectExpr(
            *_OF_TEXT, block_expr, "is_left", "body"
        ).repartition(n_tasks, "party", "block")
        return repartitioned.groupBy("party", "block").applyInArrow(
            lambda rows: kernel(rows), schema
        )

    def links(self) -> Saved:
        """Compare the full texts and return all links between the labels of outsiders and of their matches."""
        kernel = partial(_find_links_in_block, self._similarity)
        return settle(
            self._in_blocks(
                self._of_texts,
                self.n_blocks,
                self._bodies,
                kernel,
                "src bigint, dst bigint",
            )
        )

    def proposals(self, per_text: int) -> Saved:
        """Return up to ``per_text`` candidates per outsider ``src``, plus one flagged ``is_surplus`` if more exist."""
        n_words = self._similarity.shingle_words
        spark = self._bodies.sparkSession
        member_texts = self._bodies.join(
            self._sides.rows.select("text_no").distinct(), "text_no"
        )
        bitmap = map_blocks(
            lambda texts: build_parity_bitmaps(build_shingle_sets(texts, n_words)),
            "binary",
            col("text"),
        )
        repartitioned = member_texts.repartition(
            settings.shuffle_partitions(spark), "text_no"
        )
        bitmaps = settle(repartitioned.select("text_no", bitmap.alias("bitmap")))

        kernel = partial(_find_candidates_in_block, self._similarity, per_text + 1)
        pairs = self._in_blocks(
            *self._strips(_BITMAP_STRIP), bitmaps.rows, kernel, _PROPOSED
        )
        ranked = pairs.selectExpr(
            "*", "row_number() OVER (PARTITION BY src ORDER BY doubt, dst) AS place"
        )
        top_pairs = ranked.filter(f"place <= {per_text + 1}").withColumn(
            "is_surplus", col("place") > per_text
        )
        candidates = settle(
            top_pairs.drop("doubt", "place"), any_surplus=F.max("is_surplus")
        )
        bitmaps.discard()
        return candidates
