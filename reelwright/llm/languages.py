"""Two-stage language identification: predict the language family, then the language within it.

Each stage is a one-vs-one classifier, with a linear support vector machine (SVM) trained on each
pair of classes. The Spanish-vs-Portuguese SVM therefore learns the features that separate those
two, which in a classifier over all languages would be outweighed by the features that separate both
from the rest. The features are hashed character n-grams (n = 1 to 3) of the full text.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    map_from_arrays,
    row_number,
    xxhash64,
)

from reelwright.llm.batches import to_list_array, with_arrow_columns
from reelwright.llm.columns import column
from reelwright.llm.ordinal import sigmoid
from reelwright.llm.words import normalize_terms
from reelwright.operators.frames import create_summary_df
from reelwright.runtime import Scratch

UNDETERMINED_LANGUAGE = "und"
EXAMPLES_PER_LANGUAGE = 2_000
MAX_LANGUAGES = 300

# Closely related languages by ISO 639-1 code. Unlisted languages form one additional family.
LANGUAGE_FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi".split(),
    "romance": "ca es fr gl it la oc pt rm ro".split(),
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk".split(),
    "baltic": "lt lv".split(),
    "celtic": "br cy ga gd".split(),
    "indo-aryan": "as bn gu hi mr ne or pa sd si ur".split(),
    "iranian": "fa ku ps tg".split(),
    "uralic": "et fi hu se".split(),
    "turkic": "az ba kk ky tk tr tt ug uz".split(),
    "semitic": "am ar he mt ti".split(),
    "dravidian": "kn ml ta te".split(),
    "austronesian": "id jv mg mi ms su tl".split(),
    "bantu": "rw sn sw xh zu".split(),
    "sino-tibetan": "bo my zh".split(),
}

_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3

# SVM penalty for margin violations (C) and stopping criteria for training.
_SVM_COST = 10.0
_TOLERANCE = 0.01
_MAX_EPOCHS = 100

# Scales decision values so that a text on the SVM margin gets a confidence of 0.98.
_SIGMOID_SCALE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One linear SVM per pair of ``names``, stored as a row of ``weights`` with the bias last."""

    names: list[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-voted class and its minimum pairwise confidence, which also breaks ties."""
        margins = features @ self.weights[:, :-1].T + self.weights[:, -1]
        pairwise_margins = np.full(
            (len(features), len(self.names), len(self.names)), np.inf
        )
        positive_classes, negative_classes = np.triu_indices(len(self.names), 1)
        (
            pairwise_margins[:, positive_classes, negative_classes],
            pairwise_margins[:, negative_classes, positive_classes],
        ) = (margins, -margins)
        confidence = sigmoid(_SIGMOID_SCALE * pairwise_margins.min(axis=2))
        predictions = ((pairwise_margins > 0).sum(axis=2) + confidence / 2).argmax(
            axis=1
        )
        return (
            np.array(self.names, object)[predictions],
            confidence[np.arange(len(predictions)), predictions],
        )


@dataclass(frozen=True)
class LanguageModel:
    families: OneVsOneClassifier
    within: dict[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> dict:
        languages = np.full(len(texts), UNDETERMINED_LANGUAGE, object)
        scores = np.zeros(len(texts))
        if self.within:
            features = _extract_features(texts)
            has_letter = np.asarray(
                pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
            )
            families, family_confidence = self.families.decide(features)
            for family in set(families[has_letter]):
                in_family = has_letter & (families == family)
                languages[in_family], scores[in_family] = self.within[family].decide(
                    features[in_family]
                )
            scores *= family_confidence
        return {"lang_pred": languages, "score": scores}


def fit_language_model(
    docs: DataFrame,
    *,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a model on the language labels in ``docs``, supporting up to ``MAX_LANGUAGES`` labels.

    Each class of a pairwise SVM uses at most ``examples_per_language`` distinct texts, sampled by
    hash; a family splits that quota among its languages. Each SVM is trained in its own task. Rows
    with no label or no letters are skipped. A model trained on no languages predicts ``und``.
    """
    labelled_df = docs.select(
        column(language_column).cast("string").alias("lang"),
        column(text_column).alias("text"),
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    text_counts = (
        labelled_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{language_column} has more than {MAX_LANGUAGES} different values"
        )

    family_by_language = {
        code: family for family, codes in families.items() for code in codes
    }
    languages_by_family = defaultdict(list)
    for language, _ in sorted(text_counts):
        languages_by_family[family_by_language.get(language, "other")].append(language)
    class_sets = [
        list(languages_by_family.values()),
        *([[code] for code in codes] for codes in languages_by_family.values()),
    ]
    class_pairs = [list(combinations(classes, 2)) for classes in class_sets]
    weights = _train_pairwise_classifiers(
        labelled_df, dict(text_counts), sum(class_pairs, []), examples_per_language
    )
    family_weights, *language_weights = np.split(
        weights, np.cumsum(list(map(len, class_pairs)))[:-1]
    )
    language_classifiers = {
        family: OneVsOneClassifier(languages_by_family[family], svm_weights)
        for family, svm_weights in zip(languages_by_family, language_weights)
    }
    return LanguageModel(
        OneVsOneClassifier(list(languages_by_family), family_weights),
        language_classifiers,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, replacing existing columns of those names.

    Each text is classified independently and in full, without a shuffle. Null texts and texts with
    no letters get ``und`` and 0. Exact ties resolve to the alphabetically first language.
    """
    return with_arrow_columns(
        docs, column(text_column), model.predict, "lang_pred string, score double"
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Return an L2-normalised vector per text: the square roots of its hashed n-gram frequencies."""
    padded = [f" {text}  " for text in normalize_terms(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    is_letter = code_points > ord("9")
    code_points = np.where(is_letter, code_points, np.uint32(ord(" ")))
    row_offsets = np.repeat(
        np.arange(len(texts)) * _NUM_FEATURES, list(map(len, padded))
    )
    counts = np.zeros(len(texts) * _NUM_FEATURES, np.float32)
    hashes = np.zeros_like(code_points)
    for char_offset in range(_MAX_NGRAM_LENGTH):
        end = len(code_points) - char_offset
        hashes = (
            (hashes[:end] ^ (hashes[:end] >> 15)) + code_points[char_offset:]
        ) * np.uint32(0x9E3779B1)
        in_word = is_letter[min(char_offset, 1) :][:end]
        flat_indices = row_offsets[:end] + (hashes >> (32 - _FEATURE_BITS))
        np.add.at(counts, flat_indices[in_word], np.float32(1))
    counts = counts.reshape(len(texts), _NUM_FEATURES)
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def _extract_sparse_features(texts: pa.Array) -> dict:
    dense = _extract_features(texts)
    rows, feature_indices = np.nonzero(dense)
    return {
        "places": to_list_array(feature_indices.astype(np.int16), rows, len(texts)),
        "values": to_list_array(dense[rows, feature_indices], rows, len(texts)),
    }


def _train_pairwise_classifiers(
    labelled_df: DataFrame,
    text_counts: dict[str, int],
    class_pairs: list[tuple],
    max_examples: int,
) -> np.ndarray:
    """Return one row of SVM weights per class pair, where each class is a list of languages."""
    weights = np.zeros((len(class_pairs), _NUM_FEATURES + 1), np.float32)
    if not class_pairs:
        return weights
    quotas_df = create_summary_df(
        labelled_df.sparkSession,
        [
            (pair_index, language, sign, max(1, max_examples // len(class_languages)))
            for pair_index, class_pair in enumerate(class_pairs)
            for class_languages, sign in zip(class_pair, (1, -1))
            for language in class_languages
        ],
        "duel int, lang string, sign int, quota int",
    )
    with Scratch() as scratch:
        examples_df = scratch.table(
            _sample_training_examples(labelled_df, text_counts, max_examples)
        )
        training_df = examples_df.join(broadcast(quotas_df), "lang").filter(
            col("rank") <= col("quota")
        )
        weights_df = training_df.groupBy("duel").applyInArrow(
            _fit_binary_svm, "duel int, weights array<float>"
        )
        weights_table = weights_df.toArrow()
    flat_weights = pc.list_flatten(weights_table["weights"]).to_numpy()
    weights[weights_table["duel"].to_numpy()] = flat_weights.reshape(
        -1, _NUM_FEATURES + 1
    )
    return weights


def _sample_training_examples(
    labelled_df: DataFrame, text_counts: dict[str, int], max_examples: int
) -> DataFrame:
    """Sample slightly over ``max_examples`` distinct texts per language, with features and ``rank``.

    Texts are downsampled by hash and deduplicated first, as each language is ranked in one task.
    """
    sample_fractions = [
        (1.2 * max_examples + 20) / max(count, 1) for count in text_counts.values()
    ]
    sample_fraction = map_from_arrays(lit(list(text_counts)), lit(sample_fractions))[
        col("lang")
    ]
    hashed_df = labelled_df.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    sampled_df = hashed_df.filter(col("draw") < sample_fraction).distinct()
    features_df = with_arrow_columns(
        sampled_df,
        col("text"),
        _extract_sparse_features,
        "places array<short>, values array<float>",
    )
    rank_window = Window.partitionBy("lang").orderBy("draw")
    return features_df.drop("text").withColumn("rank", row_number().over(rank_window))


def _fit_binary_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("draw", "ascending"), ("lang", "ascending")])
    feature_indices = [
        np.append(row, _NUM_FEATURES) for row in examples["places"].to_numpy()
    ]
    signed_values = [
        sign * np.append(row, 1)
        for row, sign in zip(
            examples["values"].to_numpy(), examples["sign"].to_pylist()
        )
    ]
    weights = np.zeros(_NUM_FEATURES + 1)
    duals = np.zeros(len(examples))
    diagonal_term = 0.5 / _SVM_COST
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        previous_duals = duals.copy()
        for row in rng.permutation(len(examples)):
            gradient = (
                weights[feature_indices[row]] @ signed_values[row]
                - 1
                + diagonal_term * duals[row]
            )
            step = max(
                -duals[row],
                -gradient / (signed_values[row] @ signed_values[row] + diagonal_term),
            )
            if step:
                duals[row] += step
                weights[feature_indices[row]] += step * signed_values[row]
        if np.abs(duals - previous_duals).max() < _TOLERANCE:
            break
    return pa.table(
        {"duel": examples["duel"][:1], "weights": [weights.astype(np.float32)]}
    )
