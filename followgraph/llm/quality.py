"""Select text that resembles a trusted sample, using importance resampling (Xie, Santurkar, Ma and Liang, 2023).

The target and the raw corpus are each modelled as a bag of hashed n-grams. A document's importance weight is its
target-to-raw likelihood ratio, and Gumbel top-k samples by those weights without replacement.
"""

from functools import partial
from math import inf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    ifnull,
    isnotnull,
    lit,
    try_divide,
    when,
)

from followgraph.llm.kernels.arrays import (
    sizes_to_offsets,
    chain,
    to_struct_array,
    segment_sums,
)
from followgraph.llm.kernels.words import NOT_ALPHANUMERIC, WHITE_SPACE, split_words
from followgraph.llm.support.columns import (
    evaluate_once,
    pack_columns,
    unpack_columns,
    utf8,
)
from followgraph.llm.support.lookups import settle
from followgraph.llm.support.samples import sample_doc_ids, uniform
from followgraph.llm.support.tasks import map_blocks, sum_over_blocks
from followgraph.scaling.running import running_totals

# Weights are normalized to a passage of this many n-grams, to avoid length bias.
PASSAGE_NGRAMS = 256

_NOT_PUNCTUATION = bytes(
    code for code in range(256) if code in WHITE_SPACE or code not in NOT_ALPHANUMERIC
)
_START, _DITTO = 0, 1
_PSEUDO_COUNT = 5.0

# Log ratios are summed as fixed-point integers, so that a document's weight does not depend on which block it is in.
_FIXED_POINT_SCALE = 1 << 20


def _hash_ngrams(
    texts: pa.Array, n_buckets: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the hash buckets and per-text counts of unigrams, bigrams and punctuation sequences.

    A word equal to the previous one becomes the ``_DITTO`` token, or hashing would hide repetitions of rare words.
    """
    words = split_words(texts, NOT_ALPHANUMERIC)
    punctuation = split_words(texts, _NOT_PUNCTUATION)

    def lag(tokens: np.ndarray) -> np.ndarray:
        previous = np.roll(tokens, 1)
        previous[sizes_to_offsets(words.sizes)[:-1][words.sizes > 0]] = _START
        return previous

    word_hashes = words.hashes()[words.ids]
    tokens = np.where(word_hashes == lag(word_hashes), _DITTO, word_hashes)
    features = (
        (tokens, words),
        (chain(lag(tokens), tokens), words),
        (punctuation.hashes()[punctuation.ids], punctuation),
    )
    return [
        ((hashes % n_buckets).view(np.int64), source.sizes)
        for hashes, source in features
    ]


def _count_raw_and_target_ngrams(
    n_buckets: int, texts: pa.Array, is_target: pa.Array
) -> np.ndarray:
    counts = np.zeros((2, n_buckets))
    for buckets, sizes in _hash_ngrams(texts, n_buckets):
        target_mask = np.repeat(is_target.to_numpy(zero_copy_only=False), sizes)
        counts += [
            np.bincount(buckets, minlength=n_buckets),
            np.bincount(buckets[target_mask], minlength=n_buckets),
        ]
    return counts.ravel()


def _sum_log_ratios(fixed_ratios: np.ndarray, texts: pa.Array) -> pa.Array:
    features = _hash_ngrams(texts, len(fixed_ratios))
    total = sum(
        segment_sums(fixed_ratios[buckets], sizes) for buckets, sizes in features
    )
    return to_struct_array(
        n_ngrams=sum(sizes for _, sizes in features),
        log_ratio=total / _FIXED_POINT_SCALE,
    )


def fit_log_ratios(
    docs: DataFrame,
    targets: DataFrame,
    n_buckets: int = 10_000,
    max_targets: int = 200_000,
    seed: int = 1,
) -> np.ndarray:
    """Return the log ratio of each bucket's probability in the target text to its probability in all of ``docs``.

    The target consists of the documents whose ``doc_id`` is in ``targets``, sampled down to at most ``max_targets``
    ids. Null and duplicate target ids are ignored. Without any target text, all ratios are 1 (log ratio 0).
    """
    target_ids = broadcast(
        sample_doc_ids(targets, max_targets, seed).withColumn("is_target", lit(True))
    )
    flagged_texts = (
        docs.select("doc_id", "text")
        .join(target_ids, "doc_id", "left")
        .select(utf8(), isnotnull("is_target"))
    )
    raw, target = sum_over_blocks(
        flagged_texts, partial(_count_raw_and_target_ngrams, n_buckets), 2 * n_buckets
    ).reshape(2, -1)
    # Scale to the same total so that both models get the same smoothing and an empty bucket is neutral.
    return np.log(
        (target + _PSEUDO_COUNT)
        / (raw * target.sum() / max(raw.sum(), 1) + _PSEUDO_COUNT)
    )


class ResampleConfig:
    """Samples ``k`` documents without replacement, with probabilities proportional to their importance weights.

    By default ``k`` is the number of documents whose geometric mean n-gram likelihood ratio (target to corpus) is at
    least ``min_ratio``, so the sample is large enough for all documents that resemble the target.

    Null and blank texts have a null weight and are never sampled. The noise is determined by ``doc_id`` and ``seed``,
    so duplicate rows tie and are kept or dropped together, which may make the sample larger than ``k``. Empty input
    returns no rows. Very long texts are scored in full, and their weights are normalized by length.
    """

    def __init__(
        self,
        docs: DataFrame,
        log_ratios: np.ndarray,
        k: int | None = None,
        min_ratio: float = 2 / 3,
        seed: int = 0,
    ):
        kernel = partial(
            _sum_log_ratios, np.rint(log_ratios * _FIXED_POINT_SCALE).astype(np.int64)
        )
        ratios = map_blocks(
            kernel, "n_ngrams bigint, log_ratio double", utf8("row.text")
        )
        scored = pack_columns(docs, noise=-F.log(-F.log(uniform(seed)))).select(
            "*", evaluate_once(ratios)
        )
        log_weight = PASSAGE_NGRAMS * try_divide("log_ratio", "n_ngrams")
        self._keyed = scored.withColumns(
            {"log_weight": log_weight, "gumbel_key": log_weight + col("noise")}
        )

        self._keys = settle(
            self._keyed.select(
                "row.doc_id", "n_ngrams", "log_ratio", "log_weight", "gumbel_key"
            ),
            n_weighted=count("log_weight"),
            n_alike=count(
                when(col("log_weight") >= PASSAGE_NGRAMS * log(min_ratio), 1)
            ),
        )
        self.k = (
            self._keys.measures["n_alike"]
            if k is None
            else min(k, self._keys.measures["n_weighted"])
        )
        self._is_drawn: Column = ifnull(
            col("gumbel_key") >= self._kth_key(), lit(False)
        )

    def _kth_key(self) -> float:
        """Return the k-th largest Gumbel key. Ranking is range-partitioned, since k may be most of the corpus."""
        if self.k < 1:
            return inf
        ranked = running_totals(
            self._keys.rows.select("gumbel_key").dropna(),
            [desc("gumbel_key")],
            rank="1",
        )
        return ranked.filter(col("rank") == self.k).collect()[0].gumbel_key

    def verdicts(self) -> DataFrame:
        """Return ``(doc_id, n_ngrams, log_ratio, log_weight, gumbel_key, kept)`` for each document."""
        return self._keys.rows.withColumn("kept", self._is_drawn)

    def kept(self) -> DataFrame:
        """Return the sampled documents with all columns unchanged. Rescoring them is cheaper than shuffling them."""
        return unpack_columns(self._keyed.filter(self._is_drawn))
