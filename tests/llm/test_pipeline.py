import pytest

import corpus_pipeline
from reelwright.llm.queries import read_table
from reelwright.llm.tokens import Tokenizer
from reelwright.operators.frames import create_summary_df
from reelwright.runtime import scratch_table
from tests.llm.support import random_words, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

TOXIC, COPY, NEAR_COPY, QUOTING, EXCERPT, LEAK, NULL, EMPTY, LONG = range(100, 109)


def write_corpus(spark, folder, texts, labels, benchmark_texts):
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": (
            rows,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": (labels, "doc_id long, toxic int"),
        "benchmark": (enumerate(benchmark_texts), "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        create_summary_df(spark, data, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Write 100 labelled documents, every fifth with the fake toxic word "vilk", then the test cases."""
    words = {
        seed: random_words(seed, 200) + ["vilk"] * 2 * (seed % 5 == 0)
        for seed in range(101)
    }
    words |= {
        COPY: words[1],
        NEAR_COPY: [*words[2], "more"],
        QUOTING: random_words(QUOTING, 100) + words[3][:60],
        EXCERPT: words[4][:70],
        LEAK: random_words(LEAK, 50) + random_words(999, 20),
        EMPTY: [],
        LONG: random_words(LONG, 100_000),
    }
    texts = {doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()} | {
        NULL: None
    }
    labels = [(seed, int(seed % 5 == 0)) for seed in range(100)]
    folder = tmp_path_factory.mktemp("corpus")
    return write_corpus(spark, folder, texts, labels, [" ".join(random_words(999, 20))])


def test_each_stage_removes_only_expected_documents(spark, corpus):
    docs_df = with_conflicting_columns(read_table(spark, corpus, "documents"))
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    removed_ids_by_stage = [
        set(range(0, TOXIC + 1, 5)),
        {COPY, NEAR_COPY},
        {EXCERPT},
        {LEAK},
    ]
    expected = dict(collect_rows(docs_df, "doc_id", "text"))
    for (name, stage), removed_ids in zip(
        cleaning_stages, removed_ids_by_stage, strict=True
    ):
        input_df = docs_df
        docs_df = scratch_table(stage(spark, docs_df, corpus))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in removed_ids
        }
        if name == "substring_dedup":
            expected[QUOTING] = " ".join(random_words(QUOTING, 100))
        assert docs_df.dtypes == input_df.dtypes
        assert sorted(collect_rows(docs_df, "doc_id", "text")) == sorted(
            expected.items()
        )

    assert dict(collect_rows(docs_df, "doc_id", "n_chars"))[QUOTING] == len(
        expected[QUOTING]
    )
    packed_df = corpus_pipeline.run(spark, corpus)
    assert {doc_id for (doc_id,) in collect_rows(packed_df, "doc_id")} == set(expected)
    assert_same_rows(packed_df, packing_stage(spark, docs_df, corpus))

    decode = Tokenizer.load().encoding.decode
    decoded_texts = dict.fromkeys(expected, "")
    for doc_id, _, token_ids in sorted(
        collect_rows(packed_df, "doc_id", "piece", "token_ids")
    ):
        decoded_texts[doc_id] += decode(token_ids)
    assert decoded_texts == {doc_id: text or "" for doc_id, text in expected.items()}


def test_duplicate_and_null_rows_pass_through_all_stages(spark, corpus):
    text = " ".join(random_words(7, 60))
    rows = [
        *[(1, text, None, None, None)] * 2,
        (None, f"{text} own", None, None, 0),
        (None,) * 5,
    ]
    docs_df = create_summary_df(
        spark, rows, read_table(spark, corpus, "documents").schema.toDDL()
    )
    for _, stage in corpus_pipeline.STAGES:
        cleaned_df = docs_df
        docs_df = scratch_table(stage(spark, docs_df, corpus))
    expected = [(None, None), (None, "own"), (1, text), (1, text)]
    assert (
        collect_rows(cleaned_df.orderBy("doc_id", "text"), "doc_id", "text") == expected
    )
    assert docs_df.filter("batch_id IS NOT NULL").count() == 3


def test_empty_corpus_produces_no_batches(spark, tmp_path):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}, [], []))
        )
        == []
    )
