"""Score texts with a hidden Markov model (HMM) trained on the corpus.

Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. A state emits the end token, one of
the most frequent words, or the "rare" symbol, which represents any other word in proportion to its smoothed count. The
model therefore covers the full vocabulary, which stays in a DataFrame, while the broadcast part has a fixed size.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    length,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from followgraph.errors import NotConvergedError
from followgraph.llm.kernels.arrays import (
    sizes_to_offsets,
    to_list_array,
    to_struct_array,
    segment_sums,
)
from followgraph.llm.kernels.hidden_markov import HiddenMarkov
from followgraph.llm.kernels.words import TokenizedTexts, byte_sizes, split_words
from followgraph.llm.support.columns import (
    evaluate_once,
    pack_columns,
    unpack_columns,
    utf8,
)
from followgraph.llm.support.lookups import settle
from followgraph.llm.support.tasks import (
    BLOCK_BYTES,
    iter_blocks,
    map_blocks,
    broadcast_fields,
    sum_over_blocks,
)

SMOOTHING = 0.1

_END_SYMBOL = 0
_LEVELS_PER_DOUBLING = 16
_PRIOR_TOKENS_PER_SYMBOL = 1.0
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, log_counts double, log_model double, tail array<binary>"

# The entire head vocabulary is looked up once per block of texts, so these blocks are larger than usual.
_TEXT_BLOCK_BYTES = 2 * BLOCK_BYTES

# Similar-length texts share their time steps, so training sorts this many bytes by length before splitting into blocks.
_SORT_BLOCK_BYTES = 8 * BLOCK_BYTES

log = logging.getLogger(__name__)


class _HeadVocabulary(NamedTuple):
    """The end token (an empty word), then the top words by descending count. The first ``rare`` are HMM symbols."""

    words: pa.Array
    counts: np.ndarray
    rare: int

    def ranks(self, words: TokenizedTexts) -> np.ndarray:
        """Return each token's index in the head, including end tokens. Words outside the head map to its length."""
        # The hash table is rebuilt for each block, so build it on the block's vocabulary, which is smaller.
        ids = (
            pc.index_in(self.words, words.vocabulary)
            .fill_null(len(words.vocabulary))
            .to_numpy()
        )
        rank_by_id = np.full(len(words.vocabulary) + 1, len(self.words), np.int32)
        rank_by_id[ids] = np.arange(len(self.words))
        return np.insert(
            rank_by_id[words.ids], sizes_to_offsets(words.sizes)[1:], _END_SYMBOL
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM with the ``(word, count)`` table and token count of its training corpus."""

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    head: _HeadVocabulary
    chain: HiddenMarkov


def _compute_symbol_weights(
    head: _HeadVocabulary, n_tokens: int, n_types: int
) -> np.ndarray:
    """Return each symbol's smoothed count. The last covers all rare words, plus one pseudocount for unknown words."""
    symbol_counts = head.counts[: head.rare]
    return np.append(
        symbol_counts + SMOOTHING,
        n_tokens
        - symbol_counts.sum()
        + SMOOTHING * (n_types - np.count_nonzero(symbol_counts) + 1),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for (texts,) in iter_blocks(batch.columns):
            words = split_words(texts)
            vocabulary = pa.concat_arrays(
                [words.vocabulary.cast(pa.binary()), pa.array([b""])]
            )
            yield pa.record_batch(
                {
                    "word": vocabulary,
                    "count": np.append(np.bincount(words.ids), len(texts)),
                }
            )


def _build_head_vocabulary(
    vocabulary: DataFrame, n_symbols: int, max_words: int
) -> _HeadVocabulary:
    """Select the top words as whole bins of a log-scale count histogram, so no task has to rank the vocabulary."""
    is_end = length("word") == 0
    count_bin = floor(_LEVELS_PER_DOUBLING * log2("count"))
    histogram = sorted(
        vocabulary.filter(~is_end).groupBy(count_bin).count().collect(), reverse=True
    )
    within_limit = np.cumsum([n_words for _, n_words in histogram]) <= max_words
    selected = vocabulary.filter(
        is_end | count_bin.isin([row[0] for row in histogram[: within_limit.sum()]])
    ).toArrow()
    words = selected.filter(pc.field("word") != b"").sort_by(
        [("count", "descending"), ("word", "ascending")]
    )
    n_end_tokens = sum(selected.filter(pc.field("word") == b"")["count"].to_pylist())
    tokens = pa.concat_arrays(
        [
            pa.array([b""], pa.large_binary()),
            *words["word"].cast(pa.large_binary()).chunks,
        ]
    )
    return _HeadVocabulary(
        tokens,
        np.insert(words["count"].to_numpy(), _END_SYMBOL, n_end_tokens),
        min(n_symbols - 1, len(tokens)),
    )


def _encode_texts(head: _HeadVocabulary, texts: pa.Array) -> pa.Array:
    """Encode each text as a binary sequence of uint16 symbol ids."""
    words = split_words(texts)
    symbols = np.minimum(head.ranks(words), head.rare).astype(np.uint16)
    buffers = [
        None,
        pa.py_buffer(2 * sizes_to_offsets(words.sizes + 1)),
        pa.py_buffer(symbols),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)


def _compute_block_counts(hmm: HiddenMarkov, encoded: pa.Array) -> np.ndarray:
    symbols = np.frombuffer(b"".join(encoded.to_numpy(zero_copy_only=False)), np.uint16)
    return np.append(*hmm.expected_counts(symbols, byte_sizes(encoded) // 2))


def _compute_expected_counts(hmm: HiddenMarkov, encoded: pa.Array) -> np.ndarray:
    sorted_by_length = encoded.take(np.argsort(byte_sizes(encoded), kind="stable"))
    return sum(
        _compute_block_counts(hmm, block)
        for (block,) in iter_blocks([sorted_by_length])
    )


def _run_baum_welch_step(
    encoded: DataFrame, hmm: HiddenMarkov, prior_emissions: np.ndarray
) -> tuple[HiddenMarkov, float]:
    """Run one Baum-Welch iteration and return the updated model and the log-likelihood before the update.

    All partitions compute expected counts under the same model, and the results are summed.
    """
    broadcast_hmm, (n_states, n_symbols) = (
        broadcast_fields(encoded.sparkSession, hmm),
        hmm.emission.shape,
    )
    n_counts = n_states * (1 + n_states + n_symbols)
    totals = sum_over_blocks(
        encoded,
        lambda block: _compute_expected_counts(broadcast_hmm(), block),
        n_counts + 1,
        _SORT_BLOCK_BYTES,
    )
    return (
        HiddenMarkov.from_counts(totals[:-1].reshape(n_states, -1), prior_emissions),
        totals[-1],
    )


def _train_hmm(
    encoded: DataFrame,
    hmm: HiddenMarkov,
    unigram: np.ndarray,
    min_gain: float,
    max_passes: int,
) -> HiddenMarkov:
    """Run Baum-Welch until the log-likelihood gain is at most ``min_gain`` and no longer increasing.

    Both conditions are needed because gains are also small while the states are still similar. The first gain is
    ignored, since it only corrects the random initialization.
    """
    log_likelihoods = []
    for iteration in range(1, max_passes + 1):
        hmm, log_likelihood = _run_baum_welch_step(
            encoded, hmm, unigram * len(unigram) * _PRIOR_TOKENS_PER_SYMBOL
        )
        log.info(
            "Before pass %d the log10 likelihood is %.1f.", iteration, log_likelihood
        )
        log_likelihoods.append(log_likelihood)
        gains = np.abs(np.diff(log_likelihoods[1:][-3:]))
        if len(gains) == 2 and gains[1] <= min(gains[0], min_gain):
            return hmm
    raise NotConvergedError(f"The likelihood has not settled in {max_passes} passes.")


def fit_language_model(
    docs: DataFrame,
    n_states: int = 8,
    n_symbols: int = 8192,
    tolerance: float = 1e-3,
    max_passes: int = 200,
    head_words: int = 1 << 18,
    seed: int = 0,
) -> LanguageModel:
    """Count the words in ``docs``, then run Baum-Welch until the per-token log10 gain is at most ``tolerance``.

    Each pass reads every text as one sequence, regardless of length. Raises ``NotConvergedError`` if training does not
    converge within ``max_passes``. Up to ``head_words`` words are broadcast with their counts; the rest are looked up
    with a join. Null texts are treated as empty and contain only the end token, duplicate rows are all counted, and
    empty input produces a model with an empty vocabulary.
    """
    if not 2 <= n_symbols <= 1 << 16:
        raise ValueError(f"n_symbols must be from 2 to 65536, not {n_symbols}")
    texts = docs.select(utf8().alias("text"))
    counts = (
        texts.mapInArrow(_count_words, "word binary, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    vocabulary = settle(counts, n_tokens=F.sum("count"))
    n_tokens = vocabulary.measures["n_tokens"] or 0
    head = _build_head_vocabulary(vocabulary.rows, n_symbols, head_words)
    weights = _compute_symbol_weights(head, n_tokens, vocabulary.n_rows)
    unigram = weights / weights.sum()

    broadcast_head = broadcast_fields(docs.sparkSession, head)
    symbols = map_blocks(
        lambda block: _encode_texts(broadcast_head(), block),
        "binary",
        texts.text,
        block_bytes=_TEXT_BLOCK_BYTES,
    )
    encoded = settle(texts.select(symbols.alias("symbols")))
    initial_hmm = HiddenMarkov.around(unigram, n_states, seed)
    hmm = _train_hmm(
        encoded.rows, initial_hmm, unigram, tolerance * n_tokens, max_passes
    )
    encoded.discard()
    return LanguageModel(vocabulary.rows, n_tokens, vocabulary.n_rows, head, hmm)


def _score_block(
    head: _HeadVocabulary, hmm: HiddenMarkov, rare_weight: float, texts: pa.Array
) -> pa.Array:
    """Compute both partial scores, omitting the log counts of words outside the head, which are returned in ``tail``."""
    words = split_words(texts)
    ranks, sizes = head.ranks(words), words.sizes + 1
    log_counts = np.append(np.log10(head.counts + SMOOTHING), 0)[ranks]
    rare_log_probs = np.where(ranks >= head.rare, log_counts - log10(rare_weight), 0)
    in_tail = ranks == len(head.words)
    return to_struct_array(
        n_tokens=sizes,
        n_known=segment_sums(np.append(head.counts > 0, 0)[ranks], sizes),
        log_counts=segment_sums(log_counts, sizes),
        log_model=hmm.log10_likelihoods(np.minimum(ranks, head.rare), sizes)
        + segment_sums(rare_log_probs, sizes),
        tail=to_list_array(
            words.vocabulary.take(words.ids[in_tail[ranks != _END_SYMBOL]]),
            segment_sums(in_tail.astype(np.int64), sizes),
        ),
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    ``score`` is the exact log10 probability of the full text under the model, and ``base_score`` is the same under
    smoothed unigram counts alone. Null texts are treated as empty, and texts of any length are scored without underflow.
    Duplicate rows are preserved, empty input returns no rows, and existing columns with the same names are replaced.
    """
    broadcast_head = broadcast_fields(docs.sparkSession, model.head)
    broadcast_hmm = broadcast_fields(docs.sparkSession, model.chain)
    rare_weight = _compute_symbol_weights(model.head, model.n_tokens, model.n_types)[-1]

    def compute_partial_scores(texts: pa.Array) -> pa.Array:
        return _score_block(broadcast_head(), broadcast_hmm(), rare_weight, texts)

    scores = evaluate_once(
        map_blocks(
            compute_partial_scores,
            _SCORE_SCHEMA,
            utf8("row.text"),
            block_bytes=_TEXT_BLOCK_BYTES,
        )
    )
    partial_scores = pack_columns(docs).select(
        col("row").dropFields("text").alias("row"), scores
    )
    rows = settle(
        partial_scores.withColumn("row_no", monotonically_increasing_id())
    ).rows

    # Words that were frequent in training are in the head. Spark's skew join handles words that are frequent only here.
    tail_counts = rows.select("row_no", explode("tail").alias("word")).join(
        model.vocabulary, "word", "left"
    )
    tail_scores = tail_counts.groupBy("row_no").agg(
        count("count").alias("tail_known"),
        F.sum(F.log10(zeroifnull("count") + SMOOTHING)).alias("tail_log"),
    )
    log_total = log10(model.n_tokens + SMOOTHING * (model.n_types + 1))
    return unpack_columns(
        rows.join(tail_scores, "row_no", "left"),
        "n_tokens",
        n_known=col("n_known") + zeroifnull("tail_known"),
        base_score=col("log_counts")
        + zeroifnull("tail_log")
        - col("n_tokens") * log_total,
        score=col("log_model") + zeroifnull("tail_log"),
    )
