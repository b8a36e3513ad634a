"""Score text toxicity with cumulative-link ordinal regression on term features.

A text's score is a weighted sum of its term features, and ordered thresholds map that score to
grades: ``P(grade > k) = sigmoid(score - thresholds[k])``. Grade 0 is clean. Severity is the
expected grade, which is the sum of these probabilities.

Terms are words and their stems, so the model generalises to word forms unseen in training. Each
term is down-weighted by how likely it is to occur by chance in a clean text of the same length;
otherwise long texts would accumulate enough matches to appear toxic. To prevent clean context from
diluting a toxic passage, a text takes the maximum score over sliding windows. Windows overlap by
50% and double in size until they cover the whole text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    col,
    count_if,
    greatest,
    inline,
    lit,
    log,
    struct,
    xxhash64,
)

from reelwright.llm import ordinal
from reelwright.llm.batches import to_list_array, concat_ranges, with_arrow_columns
from reelwright.llm.columns import column
from reelwright.llm.words import TokenizedTexts, unique_counts_per_text, split_terms
from reelwright.runtime import Scratch

MAX_EXAMPLES = 20_000
MAX_TERMS = 2_000

# Word roots vary in length, so generate a stem of each length and let feature selection choose.
_STEM_LENGTHS = (3, 4, 5)

# Critical value of the G-test (log-likelihood ratio) between toxic and clean texts at p = 0.0001,
# assuming independent term occurrences.
_MIN_G_STATISTIC = 15.1

# Abusive terms tend to repeat within a text, which separates them from noise on small training
# sets. To stop a single long text from getting a term selected, cap the occurrences per text and
# require the term to appear in more than one toxic text.
_MAX_OCCURRENCES_PER_TEXT = 3
_MIN_TOXIC_TEXTS = 2

# On large training sets even common words pass the G-test, so a term must also be this many times
# as frequent in toxic texts as in clean ones.
_MIN_LIFT = 4

# A term's count is halved when a clean text of the same length contains it with this probability.
_HALF_WEIGHT_PROBABILITY = 1 / 300

# With smaller windows, a single incidental term causes false positives on long clean texts.
_MIN_WINDOW_WORDS = 200

_SCORE_SCHEMA = "severity double, grade int, toxic_probability double, toxic boolean"
_TERM_OCCURRENCES_SCHEMA = "term array<string>, uses array<long>"
_FEATURES_SCHEMA = "terms array<int>, counts array<int>, n_words long"


class _TermCounts(NamedTuple):
    """Sparse ``counts`` by text index (``owners``) and term id, plus each text's word count."""

    terms: np.ndarray
    owners: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    def features(self, clean_rates: np.ndarray) -> ordinal.SparseMatrix:
        expected_counts = clean_rates[self.terms] * self.n_words[self.owners]
        values = np.log2(
            1 + self.counts / (1 + expected_counts / _HALF_WEIGHT_PROBABILITY)
        )
        shape = len(self.n_words), len(clean_rates)
        return ordinal.SparseMatrix(self.owners, self.terms, values, shape)


class _TermOccurrences(NamedTuple):
    """Matched ``terms`` and their ascending word ``positions``; ``offsets`` delimit the texts."""

    terms: np.ndarray
    positions: np.ndarray
    offsets: np.ndarray

    def counts(self, starts: np.ndarray, lengths: np.ndarray) -> _TermCounts:
        """Count the terms in each word window, treating every window as a separate text."""
        lower, upper = np.searchsorted(self.positions, [starts, starts + lengths])
        window_indices = np.repeat(np.arange(len(starts)), upper - lower)
        base = int(self.terms.max(initial=0)) + 1
        packed_keys = (
            window_indices * base + self.terms[concat_ranges(lower, upper - lower)]
        )
        packed_keys, counts = np.unique(packed_keys, return_counts=True)
        return _TermCounts(packed_keys % base, packed_keys // base, counts, lengths)


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal toxicity model. ``clean_rates`` is each term's relative frequency in clean texts."""

    terms: list[str]
    clean_rates: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances_above(self, texts: pa.Array) -> np.ndarray:
        """Return ``P(grade > k)`` for each text and each grade ``k`` except the highest."""
        occurrences = _find_term_occurrences(texts, self.terms)
        scores = np.zeros(len(texts))
        for text_indices, starts, lengths in _iter_windows(occurrences.offsets):
            features = occurrences.counts(starts, lengths).features(self.clean_rates)
            np.maximum.at(scores, text_indices, features.times(self.weights))
        return ordinal.sigmoid(scores[:, None] - self.thresholds)


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    grade_column: str = "toxic",
    split_flags_into: int = 1,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SeverityModel:
    """Fit a model from ``labels``, which assign grades (0 and up) to some of the ids in ``docs``.

    Training uses a hash-based sample of at most ``max_examples`` labels, up to half clean and half
    toxic. Each class is weighted by its inverse sampling rate to preserve the class prior. Term
    counting and selection of the ``max_terms`` most discriminative terms run in Spark; only the
    counts of the selected terms are collected to the driver. If the labels are binary, the positive
    examples are bucketed into ``split_flags_into`` grades by their density of selected terms.

    Null or negative grades, null ids and labels with no matching document are ignored. Duplicate
    texts are deduplicated, keeping the highest grade. If there are no toxic examples, the model
    classifies every text as clean.
    """
    valid_labels = labels.select(
        column(id_column).alias("id"), column(grade_column).cast("int").alias("grade")
    ).dropna()
    class_filters = (col("grade") == 0, col("grade") > 0)
    max_per_class = max_examples // 2
    clean_sample, toxic_sample = (
        valid_labels.filter(class_filter)
        .orderBy(xxhash64("id"), "id", "grade")
        .limit(max_per_class)
        for class_filter in class_filters
    )
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    labelled = texts.join(broadcast(clean_sample.union(toxic_sample)), "id")

    with Scratch() as scratch:
        examples = scratch.table(
            labelled.groupBy("text").agg(F.max("grade").alias("grade"))
        )
        terms = _select_discriminative_terms(examples, max_terms)
        counts, grades = _collect_counts(examples, terms)

    if not grades.any():
        return SeverityModel([], np.zeros(0), np.zeros(0), np.array([np.inf]))
    clean_counts = np.bincount(
        counts.terms, counts.counts * (grades[counts.owners] == 0), len(terms)
    )
    clean_rates = (clean_counts + 1) / (counts.n_words[grades == 0].sum() + 1)
    features = counts.features(clean_rates)
    if grades.max() == 1:
        grades = _assign_quantile_grades(
            grades, features.times(np.ones(len(terms))), split_flags_into
        )
    class_counts = np.array(valid_labels.agg(*map(count_if, class_filters)).first())
    sample_weights = np.maximum(class_counts / max_per_class, 1)[np.sign(grades)]
    # Normalise the weights to mean 1 so regularisation stays relative to the actual sample size.
    weights, thresholds = ordinal.fit(
        features, grades, sample_weights / sample_weights.mean()
    )
    nonzero = np.flatnonzero(weights)
    return SeverityModel(
        [terms[index] for index in nonzero],
        clean_rates[nonzero],
        weights[nonzero],
        thresholds,
    )


def score_toxicity(
    docs: DataFrame,
    model: SeverityModel,
    *,
    cutoff: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add ``severity``, the median ``grade``, ``toxic_probability`` and ``toxic`` to every row.

    ``toxic`` is true when ``P(grade > 0)`` is at least ``cutoff``. Existing columns with these
    names are overwritten. Texts are not truncated, each is rated by its highest-scoring window, and
    no shuffle is needed. Null or empty texts have no terms and get the model's minimum severity.
    """

    def score_batch(texts: pa.Array) -> dict:
        exceedance_probs = model.chances_above(texts)
        return {
            "severity": exceedance_probs.sum(axis=1),
            "grade": (exceedance_probs >= 0.5).sum(axis=1, dtype=np.int32),
            "toxic_probability": exceedance_probs[:, 0],
            "toxic": exceedance_probs[:, 0] >= cutoff,
        }

    return with_arrow_columns(docs, column(text_column), score_batch, _SCORE_SCHEMA)


def drop_toxic(
    docs: DataFrame,
    model: SeverityModel,
    *,
    cutoff: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Filter out rows that ``score_toxicity`` flags as toxic, leaving the rest unchanged."""
    wrapped = docs.select(struct("*").alias("row"), column(text_column).alias("text"))
    return (
        score_toxicity(wrapped, model, cutoff=cutoff)
        .filter(~col("toxic"))
        .select("row.*")
    )


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Return the terms most significantly overrepresented in toxic texts, ranked by G-test."""

    def count_occurrences(texts: pa.Array) -> dict:
        words = split_terms(texts)
        candidates, candidate_indices = _extract_terms(words)
        encoded = candidates.dictionary_encode()
        term_ids, text_indices, counts = _count_terms_per_text(
            encoded.indices, candidate_indices, words
        )
        return {
            "term": to_list_array(
                encoded.dictionary.take(term_ids), text_indices, len(texts)
            ),
            "uses": to_list_array(
                np.minimum(counts, _MAX_OCCURRENCES_PER_TEXT), text_indices, len(texts)
            ),
        }

    is_toxic = (col("grade") > 0).cast("int")
    toxic_rate = examples.agg(avg(is_toxic)).first()[0]
    if toxic_rate in (None, 0, 1):
        return []
    toxic_count = col("toxic")
    total_count = col("total")
    g_statistic = 2 * sum(
        observed * log(greatest(observed, lit(1)) / (total_count * expected_rate))
        for observed, expected_rate in (
            (toxic_count, toxic_rate),
            (total_count - toxic_count, 1 - toxic_rate),
        )
    )
    ranked = (
        with_arrow_columns(
            examples, col("text"), count_occurrences, _TERM_OCCURRENCES_SCHEMA
        )
        .select("grade", inline(arrays_zip("term", "uses")))
        .groupBy("term")
        .agg(
            F.sum(is_toxic).alias("toxic_texts"),
            F.sum(is_toxic * col("uses")).alias("toxic"),
            F.sum("uses").alias("total"),
        )
        .filter(col("toxic_texts") >= _MIN_TOXIC_TEXTS)
        .filter(
            toxic_count / toxic_rate
            > _MIN_LIFT * (total_count - toxic_count) / (1 - toxic_rate)
        )
        .filter(g_statistic >= _MIN_G_STATISTIC)
        .orderBy(g_statistic.desc(), "term")
    )
    return [row.term for row in ranked.take(max_terms)]


def _collect_counts(
    examples: DataFrame, terms: list[str]
) -> tuple[_TermCounts, np.ndarray]:
    """Collect each example's term counts and grade to the driver, in deterministic order."""

    def count_terms(texts: pa.Array) -> dict:
        occurrences = _find_term_occurrences(texts, terms)
        batch_counts = occurrences.counts(
            occurrences.offsets[:-1], np.diff(occurrences.offsets)
        )
        return {
            "terms": to_list_array(batch_counts.terms, batch_counts.owners, len(texts)),
            "counts": to_list_array(
                batch_counts.counts.astype(np.int32), batch_counts.owners, len(texts)
            ),
            "n_words": batch_counts.n_words,
        }

    counts_df = with_arrow_columns(examples, col("text"), count_terms, _FEATURES_SCHEMA)
    table = counts_df.withColumn("text", xxhash64("text")).toArrow().sort_by("text")
    counts = _TermCounts(
        pc.list_flatten(table["terms"]).to_numpy(),
        pc.list_parent_indices(table["terms"].combine_chunks()).to_numpy(),
        pc.list_flatten(table["counts"]).to_numpy(),
        table["n_words"].to_numpy(),
    )
    return counts, table["grade"].to_numpy()


def _find_term_occurrences(texts: pa.Array, terms: list[str]) -> _TermOccurrences:
    words = split_terms(texts)
    candidates, candidate_indices = _extract_terms(words)
    term_ids = pc.index_in(candidates, pa.array(terms, candidates.type))
    return _TermOccurrences(
        *_map_terms_to_words(term_ids, candidate_indices), words.offsets
    )


def _iter_windows(
    offsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the text indices, start positions and lengths of the sliding windows of each size.

    The last window of a text is aligned to the end of the text so it is as long as the others.
    """
    n_words = np.diff(offsets)
    window_size = _MIN_WINDOW_WORDS
    active_texts = np.flatnonzero(n_words)
    while len(active_texts):
        stride = window_size // 2
        n_windows = (
            1
            + (np.maximum(n_words[active_texts] - window_size, 0) + stride - 1)
            // stride
        )
        text_indices = np.repeat(active_texts, n_windows)
        lengths = np.minimum(n_words[text_indices], window_size)
        relative_starts = np.minimum(
            concat_ranges(np.zeros_like(n_windows), n_windows) * stride,
            n_words[text_indices] - lengths,
        )
        yield text_indices, offsets[text_indices] + relative_starts, lengths
        active_texts = active_texts[n_words[active_texts] > window_size]
        window_size = window_size * 2


def _extract_terms(words: TokenizedTexts) -> tuple[pa.Array, np.ndarray]:
    """Return the candidate terms and, for each word, the indices of its forms among them.

    The candidates are the distinct words followed by their stems (null if the word is too short).
    """
    encoded = words.strings.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.string())
    word_ids = encoded.indices.to_numpy()
    forms = [
        vocabulary,
        *(_stem_words(vocabulary, stem_length) for stem_length in _STEM_LENGTHS),
    ]
    return pa.concat_arrays(forms), word_ids[:, None] + len(vocabulary) * np.arange(
        len(forms)
    )


def _stem_words(words: pa.Array, stem_length: int) -> pa.Array:
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, stem_length), "", "-"
    )
    return pc.if_else(pc.greater(pc.utf8_length(words), stem_length), stems, None)


def _count_terms_per_text(
    term_ids: pa.Array, candidate_indices: np.ndarray, words: TokenizedTexts
) -> tuple[np.ndarray, ...]:
    """Apply ``unique_counts_per_text`` to the non-null ``term_ids`` at ``candidate_indices``."""
    matched_ids, word_positions = _map_terms_to_words(term_ids, candidate_indices)
    return unique_counts_per_text(matched_ids, words.owners()[word_positions])


def _map_terms_to_words(
    term_ids: pa.Array, candidate_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-null ``term_ids`` at ``candidate_indices`` and the word position of each."""
    ids_by_word = term_ids.fill_null(-1).to_numpy()[candidate_indices]
    word_positions, form_indices = np.nonzero(ids_by_word >= 0)
    return ids_by_word[word_positions, form_indices], word_positions


def _assign_quantile_grades(
    binary_labels: np.ndarray, scores: np.ndarray, n_grades: int
) -> np.ndarray:
    """Bucket positive examples into grades 1 to ``n_grades`` by score quantile; others get 0."""
    bin_edges = np.quantile(
        scores[binary_labels > 0], np.arange(1, n_grades) / n_grades
    )
    return binary_labels * (1 + np.searchsorted(bin_edges, scores))
