"""Two-stage language identification: predict a text's language family, then the language within that family.

Each family has a one-vs-rest linear SVM. Each pair of languages in a family has a one-vs-one SVM, which learns only
to distinguish those two. All classifiers are trained in parallel, one per task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    count,
    expr,
    lit,
    shiftrightunsigned,
    size,
    xxhash64,
    zeroifnull,
)

from followgraph.llm.kernels.arrays import to_list_array, to_struct_array
from followgraph.llm.kernels.letter_grams import (
    N_FEATURES,
    SparseRows,
    fit_linear_svm,
    letter_grams,
)
from followgraph.llm.support.columns import (
    UNDETERMINED_LANG,
    evaluate_once,
    pack_columns,
    text_or_empty,
    unpack_columns,
    utf8,
)
from followgraph.llm.support.lookups import settle
from followgraph.llm.support.tasks import BLOCK_BYTES, map_blocks, broadcast_fields
from followgraph.sources.tables import literal_table

# Closely related languages, by their ISO 639-1 codes.
FAMILIES = {
    "Baltic": ["lt", "lv"],
    "Celtic": ["br", "cy", "ga", "gd"],
    "Finnic": ["et", "fi"],
    "Germanic": [
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ],
    "Indo-Aryan": ["as", "bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "Iranian": ["fa", "ku", "ps", "tg"],
    "Malayo-Polynesian": ["id", "jv", "ms", "su", "tl"],
    "Romance": ["ca", "es", "fr", "gl", "it", "oc", "pt", "ro"],
    "Slavic": ["be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "Turkic": ["az", "kk", "ky", "tk", "tr", "tt", "uz"],
}

# These limits cap the broadcast model at 128 MiB.
MAX_LANGUAGES = 512
MAX_MACHINES = 512

_BLOCK_BYTES = BLOCK_BYTES // 8

type Family = tuple[str, ...]


@dataclass(frozen=True)
class TrainingConfig:
    """SVM training settings. Each class uses up to ``max_texts`` whole texts with ``max_entries`` non-zero features."""

    max_texts: int = 2_000
    max_entries: int = 4_000_000
    cost: float = 1.0
    seed: int = 0


class LanguageIdentifier(NamedTuple):
    """The trained languages grouped by family, and the classifier ``weights`` in ``list_binary_problems`` order."""

    families: list[Family]
    weights: np.ndarray


def list_binary_problems(families: list[Family]) -> list[tuple[Family, Family]]:
    """List each classifier's positive and negative languages: one-vs-rest per family, then one-vs-one within each."""
    negatives = [
        tuple(lang for other in families if other != family for lang in other)
        for family in families
    ]
    pairs = [
        ((lang_a,), (lang_b,))
        for family in families
        for lang_a, lang_b in combinations(family, 2)
    ]
    return [*zip(families, negatives), *pairs]


def _has_letter(text: str) -> Column:
    return text_or_empty(text).rlike(r"\p{L}")


def _group_by_family(
    langs: Sequence[str], known_families: Mapping[str, Sequence[str]]
) -> list[Family]:
    """Group languages by family. Variants like ``pt-BR`` fall back to their base language; unknown ones get their own."""
    family_by_lang = {
        lang.lower(): name
        for name, members in known_families.items()
        for lang in members
    }
    families = {}
    for lang in sorted(langs):
        base_lang = lang.lower().replace("_", "-").partition("-")[0]
        families.setdefault(
            family_by_lang.get(lang.lower())
            or family_by_lang.get(base_lang, (base_lang,)),
            [],
        ).append(lang)
    return [tuple(members) for members in families.values()]


def _vectorize_texts(texts: pa.Array) -> pa.Array:
    features, values, sizes = letter_grams(texts)
    return to_struct_array(
        features=to_list_array(features.astype(np.int32), sizes),
        values=to_list_array(values.astype(np.float32), sizes),
    )


def _sample_training_examples(
    labelled: DataFrame, text_counts: dict[str, int], training: TrainingConfig
) -> DataFrame:
    """Sample and vectorize texts per language, adding a 0-based rank (``place``) and prior entry count (``before``).

    Texts are downsampled during the scan, so each window partition stays bounded however large the language is.
    """
    rates = [
        (lang, (1.25 * training.max_texts + 100) / max(n, 1))
        for lang, n in text_counts.items()
    ]
    with_rates = labelled.join(
        broadcast(
            literal_table(labelled.sparkSession, rates, "lang string, rate double")
        ),
        "lang",
    )
    sampled = (
        with_rates.filter(col("draw") < col("rate") * 2.0**63)
        .select("lang", "draw", "text")
        .distinct()
    )
    vectors = map_blocks(
        _vectorize_texts,
        "features array<int>, values array<float>",
        col("text"),
        block_bytes=_BLOCK_BYTES,
    )
    window = (
        Window.partitionBy("lang")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_totals = {
        "place": count("*").over(window),
        "before": zeroifnull(F.sum(size("features")).over(window)),
    }
    examples = sampled.select("lang", "draw", evaluate_once(vectors)).withColumns(
        running_totals
    )
    return examples.filter(
        f"place < {training.max_texts} AND before < {training.max_entries}"
    )


def _fit_classifier(training: TrainingConfig, examples: pa.Table) -> pa.Table:
    (batch,) = (
        examples.sort_by([("draw", "ascending"), ("lang", "ascending")])
        .combine_chunks()
        .to_batches()
    )
    features, values = (
        batch[name].flatten().to_numpy() for name in ("features", "values")
    )
    rows = SparseRows(
        features.astype(np.int64), values, batch["features"].value_lengths().to_numpy()
    )
    weights = fit_linear_svm(
        rows,
        batch["is_positive"].to_numpy(zero_copy_only=False),
        training.cost,
        training.seed,
    )
    return pa.table(
        {"machine": batch["machine"][:1], "weights": [weights.astype(np.float32)]}
    )


def _fit_classifiers(
    examples: DataFrame, problems: list[tuple[Family, Family]], training: TrainingConfig
) -> np.ndarray:
    """Train one SVM per binary problem, splitting each class's text and entry quota evenly across its languages."""
    assignments = [
        (
            classifier_id,
            lang,
            is_positive,
            ceil(training.max_texts / len(class_langs)),
            ceil(training.max_entries / len(class_langs)),
        )
        for classifier_id, problem in enumerate(problems)
        for class_langs, is_positive in zip(problem, (True, False))
        for lang in class_langs
    ]
    schema = "machine int, lang string, is_positive boolean, max_texts bigint, max_entries bigint"
    assigned = examples.join(
        broadcast(literal_table(examples.sparkSession, assignments, schema)), "lang"
    )
    partitioned = assigned.filter(
        "place < max_texts AND before < max_entries"
    ).repartitionById(len(problems), "machine")
    fitted = partitioned.groupBy("machine").applyInArrow(
        lambda rows: _fit_classifier(training, rows),
        "machine int, weights array<float>",
    )
    return np.stack(fitted.toArrow().sort_by("machine")["weights"].to_numpy())


def fit_language_id(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    training: TrainingConfig = TrainingConfig(),
) -> LanguageIdentifier:
    """Train a language identifier on a sample of each language in the ``lang`` column, limited by ``training``.

    Rows with a null ``lang`` or no letters are ignored. Sampling is deterministic on text content, and duplicates
    count once. If there is no labelled text, the model has no languages.
    """
    sample_hash = shiftrightunsigned(xxhash64(lit(training.seed), "text"), 1).alias(
        "draw"
    )
    valid_docs = docs.filter(col("lang").isNotNull() & _has_letter("text"))
    labelled = valid_docs.select(
        col("lang").cast("string").alias("lang"), sample_hash, utf8().alias("text")
    )
    text_counts = dict(
        labelled.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    model_families = _group_by_family(list(text_counts), families)
    if (
        len(text_counts) > MAX_LANGUAGES
        or len(list_binary_problems(model_families)) > MAX_MACHINES
    ):
        raise ValueError(
            f"A model holds up to {MAX_LANGUAGES} languages, and {MAX_MACHINES} families and pairs."
        )
    if not model_families:
        return LanguageIdentifier([], np.empty((0, N_FEATURES), np.float32))
    examples = settle(_sample_training_examples(labelled, text_counts, training))
    weights = _fit_classifiers(
        examples.rows, list_binary_problems(model_families), training
    )
    examples.discard()
    return LanguageIdentifier(model_families, weights)


def _margin_to_probability(margins: np.ndarray) -> np.ndarray:
    """Convert margins to probabilities, given that squared hinge loss is minimized at a margin of 2p - 1 (Zhang, 2004)."""
    return np.clip((margins + 1) / 2, 0, 1)


def _predict_one_vs_one(
    rows: SparseRows, n_langs: int, pair_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the language with the most pairwise votes and the probability at its lowest margin, which breaks ties."""
    votes = np.zeros((n_langs, len(rows.sizes)))
    min_margins = np.full((n_langs, len(rows.sizes)), np.inf)
    for (lang_a, lang_b), weights in zip(combinations(range(n_langs), 2), pair_weights):
        margins = rows.dot(weights)
        for lang, lang_margins in (lang_a, margins), (lang_b, -margins):
            votes[lang] += lang_margins > 0
            min_margins[lang] = np.minimum(min_margins[lang], lang_margins)
    candidate_margins = np.where(votes == votes.max(axis=0), min_margins, -np.inf)
    return candidate_margins.argmax(axis=0), _margin_to_probability(
        candidate_margins.max(axis=0)
    )


def _predict_languages(model: LanguageIdentifier, texts: pa.Array) -> pa.Array:
    langs = np.full(len(texts), UNDETERMINED_LANG, object)
    scores = np.zeros(len(texts))
    rows, (family_weights, remaining_weights) = letter_grams(texts), np.split(
        model.weights, [len(model.families)]
    )
    margins = np.array([rows.dot(weights) for weights in family_weights])
    for family_id, family in enumerate(model.families):
        pair_weights, remaining_weights = np.split(
            remaining_weights, [len(family) * (len(family) - 1) // 2]
        )
        row_indices = np.flatnonzero(margins.argmax(axis=0) == family_id)
        lang_ids, probs = _predict_one_vs_one(
            rows.take(row_indices), len(family), pair_weights
        )
        langs[row_indices], scores[row_indices] = (
            np.array(family, object)[lang_ids],
            _margin_to_probability(margins[family_id, row_indices]) * probs,
        )
    return to_struct_array(lang_pred=pa.array(langs, pa.string()), score=scores)


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, computed as P(family) * P(language | family).

    Both depend only on the text, which is never truncated. Null texts and texts without letters get ``und`` with a
    score of 0, as do all texts if the model has no languages. Exact ties go to the name that sorts first.
    Duplicate rows are preserved, empty input returns no rows, and existing columns with the same names are replaced.
    """
    broadcast_model = broadcast_fields(docs.sparkSession, model)

    def predict_block(texts: pa.Array) -> pa.Array:
        return _predict_languages(broadcast_model(), texts)

    prediction = map_blocks(
        predict_block,
        "lang_pred string, score double",
        utf8("row.text"),
        block_bytes=_BLOCK_BYTES,
    )
    return unpack_columns(
        pack_columns(docs, has_letter=_has_letter("text")).select(
            "*", evaluate_once(prediction)
        ),
        lang_pred=expr(f"IF(has_letter, lang_pred, '{UNDETERMINED_LANG}')"),
        score=expr("IF(has_letter, score, 0D)"),
    )
