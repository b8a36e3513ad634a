import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from reelwright.llm import ordinal
from reelwright.llm.queries import read_table, toxicity_severity
from reelwright.llm.toxicity import (
    SeverityModel,
    drop_toxic,
    fit_severity_model,
    score_toxicity,
)
from reelwright.operators.frames import create_summary_df
from tests.llm.support import documents, random_words, with_conflicting_columns
from tests.support import collect_rows

# Synthetic insults for severity grades 1 to 3.
INSULTS = {0: [], 1: ["bumble", "dafty"], 2: ["grot", "snarg"], 3: ["vilk", "zorch"]}


def make_labels_df(spark, rows):
    return create_summary_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def graded(spark):
    rng = random.Random(0)
    grades = [rng.choice([0, 0, 0, 1, 2, 3]) for _ in range(900)]
    texts = [
        " ".join(
            random_words(seed, 40, 300) + rng.sample(INSULTS[grade], min(grade, 1))
        )
        for seed, grade in enumerate(grades)
    ]
    docs = documents(spark, texts)
    return (
        docs,
        grades,
        fit_severity_model(docs, make_labels_df(spark, enumerate(grades[:600]))),
    )


def test_predicts_grades_for_held_out_texts(graded):
    docs, grades, model = graded
    held_out_df = score_toxicity(docs.filter("doc_id >= 600"), model)
    predictions = sorted(
        collect_rows(held_out_df, "doc_id", "grade", "severity", "toxic")
    )
    assert (np.diff(model.thresholds) > 0).all() and len(model.thresholds) == 3
    assert [row[1] for row in predictions] == grades[600:]
    assert [row[2] for row in predictions] == pytest.approx(grades[600:], abs=0.3)
    assert [row[3] for row in predictions] == [grade > 0 for grade in grades[600:]]


def test_handles_edge_case_texts_and_conflicting_columns(spark, graded):
    texts = [
        None,
        "",
        "zz " * 400_000 + "VILK! " * 20_000,
        (3, "w1"),
        (3, "w1"),
        (None, "zz " * 40 + "«Grot»"),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    scored_df = score_toxicity(docs, graded[2]).orderBy("doc_id")
    assert collect_rows(scored_df, "grade") == [(2,), (0,), (0,), (3,), (0,), (0,)]
    clean_df = drop_toxic(docs, graded[2])
    assert clean_df.columns == docs.columns
    assert sorted(collect_rows(clean_df, "doc_id", "Toxic")) == [
        (doc_id, "extra") for doc_id in (0, 1, 3, 3)
    ]
    assert collect_rows(score_toxicity(documents(spark, []), graded[2])) == []


def test_long_text_with_sparse_mild_insults_is_not_toxic(spark, graded):
    words = random_words(1_000, 200_000, 300)
    words[::10_000] = INSULTS[1] * 10
    scored_df = score_toxicity(documents(spark, [" ".join(words)]), graded[2])
    assert collect_rows(scored_df, "toxic") == [(False,)]


def test_detects_insults_at_end_of_long_text(spark, graded):
    text = " ".join(random_words(1_000, 200_000, 300) + sum(INSULTS.values(), []))
    docs = documents(spark, [text, "zz " * 400_000 + "VILK!"])
    assert collect_rows(score_toxicity(docs, graded[2]), "toxic") == [(True,), (True,)]


def test_detects_toxic_passage_at_any_offset_in_long_text(spark, graded):
    clean = random_words(1_000, 200_030, 300)
    passage = ["vilk", *random_words(1_001, 80, 300), "zorch"]
    offsets = (0, 150, 99_999, len(clean))
    texts = [clean, *(clean[:offset] + passage + clean[offset:] for offset in offsets)]
    docs = documents(spark, map(" ".join, [*texts, clean[:118] + passage]))
    assert collect_rows(drop_toxic(docs, graded[2]), "doc_id") == [(0,)]
    assert (
        len(
            set(
                collect_rows(
                    score_toxicity(docs, graded[2]).filter("toxic"), "severity"
                )
            )
        )
        == 1
    )


def test_accumulates_insults_too_sparse_for_short_window(spark):
    model = SeverityModel(["grot"], np.array([1e-7]), np.array([2.0]), np.array([5.0]))
    texts = [("grot " + "zz " * 500) * repeats for repeats in (1, 8)]
    docs = documents(spark, [*texts, texts[1] + "zz " * 400_000])
    assert collect_rows(drop_toxic(docs, model), "doc_id") == [(0,)]


def test_learns_repeated_rare_insult_but_not_term_repeated_in_single_text(spark):
    toxic = [["grot"]] * 20 + [["vilk"] * 3] * 4 + [["grot", *["ramble"] * 500]]
    clean = [["vilk"]] * 3 + [[]] * 172
    texts = [
        " ".join(random_words(seed, 40, 300) + extra_words)
        for seed, extra_words in enumerate(toxic + clean)
    ]
    labels = enumerate([1] * len(toxic) + [0] * len(clean))
    model = fit_severity_model(documents(spark, texts), make_labels_df(spark, labels))
    unseen_texts = [
        " ".join(random_words(999, 40, 300) + [word] * 4) for word in ("vilk", "ramble")
    ]
    scored_df = score_toxicity(documents(spark, unseen_texts), model).orderBy("doc_id")
    assert collect_rows(scored_df, "toxic") == [(True,), (False,)]


@pytest.mark.parametrize("root", ["zog", "vilk", "snarg"])
def test_generalizes_to_unseen_word_forms_from_two_examples(spark, root):
    def make_text(seed, suffixes):
        return " ".join(
            random_words(seed, 40, 300) + [root + suffix for suffix in suffixes.split()]
        )

    texts = [make_text(0, "an er ish"), make_text(1, "ly ous ung")]
    texts += [make_text(seed, "") for seed in range(2, 60)]
    labels = [(doc_id, int(doc_id < 2)) for doc_id in range(len(texts))]
    model = fit_severity_model(documents(spark, texts), make_labels_df(spark, labels))
    scored_df = score_toxicity(
        documents(spark, [make_text(98, "dom ful ment"), make_text(99, "")]), model
    )
    assert collect_rows(scored_df.orderBy("doc_id"), "toxic") == [(True,), (False,)]


@pytest.mark.parametrize(
    "labels", [[], [(0, 0), (1, None), (None, 1), (2, -1), (99, 1)]]
)
def test_predicts_non_toxic_without_positive_examples(spark, labels):
    docs = with_conflicting_columns(documents(spark, ["a", "b", None]))
    model = fit_severity_model(docs, make_labels_df(spark, labels), split_flags_into=3)
    assert set(collect_rows(score_toxicity(docs, model), "toxic", "severity")) == {
        (False, 0.0)
    }


def test_duplicate_text_uses_highest_grade(spark):
    docs = documents(spark, ["a", "a", None])
    model = fit_severity_model(
        docs, make_labels_df(spark, [(0, 0), (1, 1), (1, 1), (2, 1)])
    )
    assert set(collect_rows(score_toxicity(docs, model), "toxic")) == {(True,)}


@pytest.mark.parametrize("max_examples", [100, 400, 2_000])
def test_max_examples_does_not_bias_toxic_probability(spark, max_examples):
    docs = documents(spark, [str(doc_id) for doc_id in range(1_000)])
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id < 100)) for doc_id in range(1_000)]
    )
    model = fit_severity_model(docs, labels, max_examples=max_examples)
    ((probability,),) = collect_rows(
        score_toxicity(documents(spark, ["a"]), model), "toxic_probability"
    )
    assert probability == pytest.approx(0.1, abs=0.005)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    dense = rng.random((30, 4))
    grades = rng.integers(4, size=30)
    matrix = ordinal.SparseMatrix(*np.nonzero(dense), dense.ravel(), dense.shape)
    point = rng.normal(size=7)

    def loss(parameters):
        bounds = np.array(
            [-np.inf, *ordinal.cuts_to_thresholds(parameters[4:]), np.inf]
        )
        cumulative_probs = ordinal.sigmoid(bounds - (dense @ parameters[:4])[:, None])
        return -np.log(np.diff(cumulative_probs)[np.arange(30), grades]).sum()

    numeric = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in np.eye(7) * 1e-6
    ]
    analytic = ordinal.compute_gradient(matrix, grades, point[:4], point[4:])
    assert analytic == pytest.approx(numeric, abs=1e-5)


def test_predicts_held_out_corpus_labels(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir / "sf0.1", name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    model = fit_severity_model(docs, labels.filter(~is_held_out), split_flags_into=3)
    ground_truth_df = labels.filter(is_held_out).select(
        "doc_id", (col("toxic") == 1).alias("truth")
    )
    scored_df = score_toxicity(docs.join(ground_truth_df, "doc_id"), model)
    y_pred, y_true = np.array(collect_rows(scored_df, "toxic", "truth")).T
    assert len(model.thresholds) == 3
    assert y_pred[y_true].mean() >= 0.85
    assert y_pred[~y_true].mean() <= 0.01


def test_query_scores_every_document(spark, sample_folder):
    rows = collect_rows(
        toxicity_severity(spark, sample_folder), "toxic", "grade", "severity"
    )
    assert len(rows) == read_table(spark, sample_folder, "documents").count()
    assert all(
        toxic == (grade > 0) and 0 <= severity <= 3 for toxic, grade, severity in rows
    )
