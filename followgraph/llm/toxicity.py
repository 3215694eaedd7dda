"""Score documents for toxicity with a bag-of-subwords classifier.

A word is embedded as the sum of its character n-grams, so an unseen misspelling still shares vectors with the word.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, lit

from followgraph.llm.kernels.subword_bags import SubwordModel, TrainingConfig, train
from followgraph.llm.support.columns import pack_columns, unpack_columns, utf8
from followgraph.llm.support.lookups import settle
from followgraph.llm.support.samples import sample_doc_ids, uniform
from followgraph.llm.support.tasks import map_blocks, broadcast_fields


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int, max_bytes: int, seed: int
) -> pa.Table:
    """Sample untruncated labelled texts in random order. The ids are broadcast to avoid shuffling the corpus."""
    doc_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    negatives, positives = (
        sample_doc_ids(
            doc_labels.filter(col("toxic") == label), max_per_class, seed
        ).withColumn("toxic", lit(label))
        for label in (0, 1)
    )
    labelled = docs.select("doc_id", utf8().alias("text")).join(
        broadcast(negatives.union(positives)), "doc_id"
    )
    sample = settle(
        labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    )
    candidates = sample.rows.filter(length("text") <= max_bytes).withColumn(
        "draw", uniform(seed + 1)
    )

    sizes = (
        candidates.select("draw", length("text").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    cutoff = (
        sizes["draw"]
        .to_numpy()[np.cumsum(sizes["size"].to_numpy()) <= max_bytes]
        .max(initial=0)
    )
    examples = candidates.filter(col("draw") <= float(cutoff)).toArrow().sort_by("draw")
    sample.discard()
    return examples


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_class: int = 5_000,
    max_bytes: int = 48 << 20,
    training: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a classifier on the documents labelled 0 or 1 in the ``(doc_id, toxic)`` rows of ``labels``.

    The random sample is limited to ``max_per_class`` documents per class and ``max_bytes`` of text in total. Null ids
    and labels are ignored, conflicting labels resolve to 1, and ids are deduplicated. With no training examples, the
    model predicts every document as non-toxic.
    """
    examples = _sample_training_examples(
        docs, labels, max_per_class, max_bytes, training.seed
    )
    return train(
        examples["text"].combine_chunks(), examples["toxic"].to_numpy(), training
    )


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.5
) -> DataFrame:
    """Add a ``score`` in [0, 1] based only on the full text, and ``predicted``, which is 1 if ``score >= threshold``.

    Null or empty text is scored from the model's bias, and long text is averaged without truncation. Duplicate rows
    are preserved, empty input returns no rows, and existing columns with the same names are replaced.
    """
    get_scorer = broadcast_fields(docs.sparkSession, model.scorer())
    scored = pack_columns(
        docs,
        score=map_blocks(lambda texts: pa.array(get_scorer()(texts)), "double", utf8()),
    )
    return unpack_columns(
        scored, "score", predicted=(col("score") >= threshold).cast("int")
    )
