"""A fastText-style text classifier over averaged subword embeddings (Joulin, Grave, Bojanowski and Mikolov, 2017)."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from followgraph.llm.kernels.arrays import (
    iter_block_slices,
    chain,
    distinct,
    mix64,
    segment_ids,
    segment_sums,
)
from followgraph.llm.kernels.words import NOT_ALPHANUMERIC, byte_sizes, split_words

_SHORTEST_GRAM, _LONGEST_GRAM = 3, 6
_COUNTED_BYTES = 1 << 20

# Minimum decrease in mean cross-entropy for an epoch to count as an improvement. This guarantees termination.
_LEAST_GAIN = 1e-3

# Lower bound on label probabilities in the validation loss, so that a few wrong labels do not drive early stopping.
_WRONG_LABELS = 0.01

# The softmax depends only on the difference between the two logits.
_CONTRAST = np.array([-1, 1], np.float32)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and AdaGrad training hyperparameters.

    One in ``n_folds`` texts is held out for validation. Training stops after ``patience`` epochs without an
    improvement in validation loss.
    """

    n_buckets: int = 1 << 19
    dimension: int = 8
    n_folds: int = 5
    patience: int = 2
    batch_size: int = 16
    learning_rate: float = 20.0
    damping: float = 1e-5
    prior_count: float = 20.0
    seed: int = 0


class _SubwordBags:
    """The bag of subwords of each text in a block: every word and its character n-grams, including word boundaries.

    This is a sparse bucket-to-text matrix, stored as two factors so that n-grams are extracted once per distinct word.
    """

    def __init__(self, texts: pa.Array, n_buckets: int):
        self._words = words = split_words(texts, NOT_ALPHANUMERIC)
        vocabulary_text = (
            b" ".join([b"", *words.spellings(), b""]).decode(errors="replace").lower()
        )
        characters = np.frombuffer(
            vocabulary_text.encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        char_word_ids = np.cumsum(characters == ord(" ")) - 1
        word_ids = [np.arange(len(words.vocabulary))]
        hashes = [words.hashes()]
        ngram_hashes = mix64(characters)
        for length in range(2, _LONGEST_GRAM + 1):
            ngram_hashes = chain(ngram_hashes[:-1], characters[length - 1 :])
            if length >= _SHORTEST_GRAM:
                valid_starts = np.flatnonzero(
                    char_word_ids[: len(ngram_hashes)] == char_word_ids[length - 2 : -1]
                )
                word_ids.append(char_word_ids[valid_starts])
                hashes.append(ngram_hashes[valid_starts])
        self._word_of = np.concatenate(word_ids)
        self._buckets = (np.concatenate(hashes) % n_buckets).view(np.int64)
        self._n_buckets = n_buckets
        self._n_subwords = np.maximum(
            segment_sums(np.bincount(self._word_of)[words.ids], words.sizes), 1
        )

    def used_buckets(self) -> np.ndarray:
        is_used = np.zeros(self._n_buckets, bool)
        is_used[self._buckets] = True
        return np.flatnonzero(is_used)

    def counts(self) -> np.ndarray:
        """Count the occurrences of each bucket after deduplicating words within each text."""
        deduplicated_ids = (
            distinct(self._words.ids << 32 | segment_ids(self._words.sizes)) >> 32
        )
        return np.bincount(
            self._buckets, np.bincount(deduplicated_ids)[self._word_of], self._n_buckets
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``bucket_values`` over each text's bag, or 0 for an empty bag."""
        word_sums = np.bincount(self._word_of, bucket_values[self._buckets])
        return (
            segment_sums(word_sums[self._words.ids], self._words.sizes)
            / self._n_subwords
        )

    def spread(self, text_grads: np.ndarray) -> np.ndarray:
        """Backpropagate gradients from texts to buckets by applying the transpose of ``average``."""
        word_grads = np.bincount(
            self._words.ids, np.repeat(text_grads / self._n_subwords, self._words.sizes)
        )
        return np.bincount(self._buckets, word_grads[self._word_of], self._n_buckets)


class Scorer(NamedTuple):
    """A trained model with its linear layer folded into the embeddings. Scores match those of the full model."""

    margins: np.ndarray
    offset: float

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        return self.of_bags(_SubwordBags(texts, len(self.margins)))

    def of_bags(self, bags: _SubwordBags) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(bags.average(self.margins) + self.offset)))


class SubwordModel(NamedTuple):
    """One embedding per subword bucket, and a linear layer that maps the mean embedding to two logits."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scorer(self) -> Scorer:
        """Return a scorer containing only the parameters needed for inference."""
        return Scorer(
            self.embeddings @ (self.weights @ _CONTRAST), float(self.bias @ _CONTRAST)
        )


def _compute_bucket_relevance(
    texts: pa.Array, labels: np.ndarray, training: TrainingConfig
) -> np.ndarray:
    """Return the square of each bucket's smoothed log-count ratio between classes (based on Wang and Manning, 2012).

    Only a few percent of words determine a label. Scaling updates by this keeps the rest from memorising the texts.
    """
    counts = np.zeros((2, training.n_buckets))
    for label in 0, 1:
        class_texts = texts.filter(labels == label).unique()
        for block in iter_block_slices(byte_sizes(class_texts), _COUNTED_BYTES):
            counts[label] += _SubwordBags(
                class_texts[block], training.n_buckets
            ).counts()
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    negative_log_counts, positive_log_counts = np.log(
        counts / class_fractions + training.prior_count
    )
    return np.square(positive_log_counts - negative_log_counts).astype(np.float32)


class Gradients(NamedTuple):
    """Gradients of a batch's mean cross-entropy.

    The embedding gradient of each ``used`` bucket is its entry in ``buckets`` times the difference between the two
    weight columns. ``weights`` and ``bias`` are the gradients for class 1; negate them for class 0.
    """

    used: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def gradients(model: SubwordModel, texts: pa.Array, labels: np.ndarray) -> Gradients:
    """Compute the gradients for a batch with one forward and backward pass."""
    bags = _SubwordBags(texts, len(model.embeddings))
    margins = np.empty(len(model.embeddings), model.embeddings.dtype)
    vectors = model.embeddings.take(bucket_ids := bags.used_buckets(), axis=0)
    margins[bucket_ids] = vectors @ (model.weights @ _CONTRAST)
    errors = (Scorer(margins, model.bias @ _CONTRAST).of_bags(bags) - labels) / len(
        labels
    )
    bucket_grads = bags.spread(errors)[bucket_ids].astype(vectors.dtype)
    return Gradients(bucket_ids, bucket_grads, bucket_grads @ vectors, errors.sum())


def _passes(
    texts: pa.Array, labels: np.ndarray, training: TrainingConfig
) -> Iterator[SubwordModel]:
    """Yield the model after initialisation and after each shuffled epoch. The same model is updated in place."""
    rng = np.random.default_rng(training.seed)
    dimension = training.dimension
    embeddings = rng.uniform(-0.01, 0.01, (training.n_buckets, dimension)).astype(
        np.float32
    )
    weights = rng.normal(0, dimension**-0.5, (dimension, 2)).astype(np.float32)
    model = SubwordModel(embeddings, weights, -_CONTRAST / 2)
    embedding_accum = np.zeros(training.n_buckets, np.float32)
    weight_accum = 0.0
    bias_accum = 0.0
    rates = training.learning_rate * _compute_bucket_relevance(texts, labels, training)
    while True:
        yield model
        order = rng.permutation(len(labels))
        for batch in np.split(
            order, range(training.batch_size, len(order), training.batch_size)
        ):
            bucket_ids, bucket_grads, weight_grads, bias_grad = gradients(
                model, texts.take(batch), labels[batch]
            )
            embedding_accum[bucket_ids] += bucket_grads**2
            weight_accum += weight_grads @ weight_grads
            bias_accum += bias_grad**2
            steps = (
                rates[bucket_ids]
                * bucket_grads
                / (np.sqrt(embedding_accum[bucket_ids]) + training.damping)
            )
            direction = model.weights @ _CONTRAST
            model.embeddings[bucket_ids] -= np.outer(
                steps, direction / np.linalg.norm(direction)
            )
            model.weights[:] -= np.outer(weight_grads, _CONTRAST) / (
                np.sqrt(weight_accum) + 1
            )
            model.bias[:] -= bias_grad * _CONTRAST / (np.sqrt(bias_accum) + 1)


def _balanced_cross_entropy(
    scorer: Scorer, texts: pa.Array, labels: np.ndarray
) -> float:
    """Return the cross-entropy with both classes weighted equally, so the majority class does not dominate."""
    scores = np.concatenate(
        [
            scorer(texts[block])
            for block in iter_block_slices(byte_sizes(texts), _COUNTED_BYTES)
        ]
    )
    losses = -np.log(np.where(labels, scores, 1 - scores).clip(_WRONG_LABELS))
    return np.average(losses, weights=1 / np.bincount(labels)[labels])


def _select_n_epochs(
    texts: pa.Array, labels: np.ndarray, training: TrainingConfig
) -> int:
    """Select the number of epochs by early stopping on a validation split.

    Duplicate texts stay in the same split. Returns 1 if there are too few texts to hold any out, or 0 for empty input.
    """
    is_validation = (
        texts.dictionary_encode().indices.to_numpy() % training.n_folds
        == training.n_folds - 1
    )
    if not is_validation.any():
        return min(len(labels), 1)
    validation_set = (texts.filter(is_validation), labels[is_validation])
    best_epoch = 0
    best_loss = np.inf
    for epoch, model in islice(
        enumerate(
            _passes(texts.filter(~is_validation), labels[~is_validation], training)
        ),
        1,
        None,
    ):
        if (
            loss := _balanced_cross_entropy(model.scorer(), *validation_set)
        ) < best_loss - _LEAST_GAIN:
            best_epoch, best_loss = epoch, loss
        elif epoch >= best_epoch + training.patience:
            return best_epoch


def train(
    texts: pa.Array, labels: np.ndarray, training: TrainingConfig
) -> SubwordModel:
    """Jointly fit the embeddings and linear layer on all texts by minimising cross-entropy against ``labels``.

    The number of epochs is selected by a preliminary run with a held-out validation set.
    """
    return next(
        islice(
            _passes(texts, labels, training),
            _select_n_epochs(texts, labels, training),
            None,
        )
    )
