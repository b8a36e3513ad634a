import random
import zlib

import numpy as np
import pytest

from reelwright.llm.languages import (
    OneVsOneClassifier,
    fit_language_model,
    identify_languages,
)
from reelwright.llm.queries import document_languages, read_table
from reelwright.operators.frames import create_summary_df
from tests.llm.support import documents, with_conflicting_columns
from tests.support import collect_rows

# Synthetic languages. Languages in the same family differ by only two syllables.
SYLLABLES = {
    "es": "la de que ra mi to ción ñe",
    "pt": "la de que ra mi to ção nhe",
    "it": "la de que ra mi to zione gli",
    "de": "ge be en ter und wa sch ß",
    "nl": "ge be en ter und wa ij oe",
    "xx": "ка то ни ру ше мо да ль",
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def random_sentence(language, seed, num_words=25):
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, random_sentence(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(80)
    ]
    rows += [(0, None, "zz"), (0, "123", "zz"), (0, "text", None), *[rows[0]] * 300]
    docs_df = with_conflicting_columns(create_summary_df(spark, rows, LABELLED_SCHEMA))
    return fit_language_model(docs_df, examples_per_language=45)


def test_model_has_family_classifier_and_pairwise_classifiers_per_family(model):
    assert model.families.names == ["germanic", "romance", "other"]
    assert [classifier.names for classifier in model.within.values()] == [
        ["de", "nl"],
        ["es", "it", "pt"],
        ["xx"],
    ]
    assert [len(classifier.weights) for classifier in model.within.values()] == [
        1,
        3,
        0,
    ]


def test_distinguishes_similar_languages_on_unseen_texts(spark, model):
    rows = [
        (seed, random_sentence(lang, seed), lang)
        for lang in SYLLABLES
        for seed in range(500, 550)
    ]
    predictions_df = identify_languages(
        create_summary_df(spark, rows, LABELLED_SCHEMA), model
    )
    for language, predicted, score in collect_rows(
        predictions_df, "lang", "lang_pred", "score"
    ):
        assert predicted == language and 0.5 < score <= 1


def test_handles_edge_cases_and_conflicting_columns(spark, model):
    long_text = (
        random_sentence("es", 1, 2_000)
        + " "
        + random_sentence("nl", 1, 200_000).upper()
    )
    texts = [
        None,
        "",
        " 12, 34 … 😀",
        long_text,
        *[(None, random_sentence("it", 999))] * 2,
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, texts)), model
    )
    rows = collect_rows(predictions_df.orderBy("doc_id"), "lang_pred", "score")
    assert [row[0] for row in rows] == ["it", "it", "und", "und", "und", "nl"]
    assert [row[1] for row in rows[2:5]] == [0.0] * 3
    assert collect_rows(identify_languages(documents(spark, []), model)) == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "a", "fi")], ("fi", 1.0))]
)
def test_handles_model_with_zero_or_one_language(spark, rows, expected):
    model = fit_language_model(create_summary_df(spark, rows, LABELLED_SCHEMA))
    predictions_df = identify_languages(documents(spark, ["b"]), model)
    assert collect_rows(predictions_df, "lang_pred", "score") == [expected]


def test_tie_resolves_to_first_class():
    predictions, confidence = OneVsOneClassifier(
        ["a", "b", "c"], np.zeros((3, 2))
    ).decide(np.ones((1, 1)))
    assert (predictions[0], confidence[0]) == ("a", 0.5)


def test_query_is_accurate_on_held_out_documents(spark, sample_folder):
    labels = dict(
        collect_rows(read_table(spark, sample_folder, "documents"), "doc_id", "lang")
    )
    rows = collect_rows(document_languages(spark, sample_folder))
    assert {row[0]: row[1] for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, predicted, _ in rows
        if held_out and predicted != "und"
    ]
    assert np.mean(is_correct) >= 0.98
