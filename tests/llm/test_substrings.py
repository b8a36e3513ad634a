import random

import numpy as np
import pytest

from reelwright.llm import substrings
from reelwright.llm.queries import repeated_passages
from reelwright.llm.substrings import drop_repeated_passages, remove_repeated_passages
from reelwright.statements import load_statement
from tests.llm.support import (
    documents,
    random_words,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows, run_sql


def brute_force(texts, window):
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(window)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
        seen.update(ngrams)
    return deduplicated


@pytest.mark.parametrize(("window", "block_bytes"), [(1, 900), (4, 900), (6, 1 << 20)])
def test_passage_removal_matches_brute_force(spark, window, block_bytes):
    rng = random.Random(window)
    texts = [
        "".join(
            word + rng.choice([" ", "\n", " \t "])
            for word in random_words(seed, seed % 60, 4)
        )
        for seed in range(150)
    ]
    result_df = remove_repeated_passages(
        documents(spark, texts), window=window, block_bytes=block_bytes
    )
    rows = sorted(collect_rows(result_df))
    assert [words_of(row[1]) for row in rows] == brute_force(texts, window)
    for (_, text, n_words, n_removed, spans), original in zip(rows, texts):
        assert n_words == len(words_of(original)) == n_removed + len(words_of(text))
        assert n_removed == sum(end - start for start, end in spans)


def test_handles_edge_cases(spark):
    rows = [
        (5, " a b c\n"),
        (5, " a b c\n"),
        (None, "x\ta b c y\n\nz "),
        (1, None),
        (2, ""),
        (3, "é é é é é é"),
        (7, "A b c"),
        (8, "a b"),
        (9, "é  é\né"),
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows), window=3, block_bytes=200
    )
    assert collect_rows(result_df.orderBy("doc_id")) == [
        (None, "x\ty\n\nz", 6, 3, ((1, 4),)),
        (1, None, 0, 0, ()),
        (2, "", 0, 0, ()),
        (3, "é é é é é é", 6, 0, ()),
        (5, " a b c\n", 3, 0, ()),
        (5, " a b c\n", 3, 0, ()),
        (7, "A b c", 3, 0, ()),
        (8, "a b", 2, 0, ()),
        (9, "", 3, 3, ((0, 3),)),
    ]


def test_removes_passage_at_end_of_very_long_text(spark):
    passage = random_words(1, 50)
    texts = [
        " ".join(passage),
        " ".join(random_words(2, 300_000) + passage),
        " ".join(passage[:49]),
    ]
    result_df = remove_repeated_passages(documents(spark, texts), block_bytes=100_000)
    assert sorted(collect_rows(result_df, "doc_id", "removed")) == [
        (0, ()),
        (1, ((300_000, 300_050),)),
        (2, ()),
    ]


def test_preserves_extra_columns_and_drops_emptied_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, ["a b", "a b", "a b c", None]))
    result_df = remove_repeated_passages(docs_df, window=2)
    assert "N_WORDS" not in result_df.columns
    assert set(collect_rows(result_df, "row", "block", "a.b", "c`d")) == {
        ("extra",) * 4
    }
    deduplicated_df = drop_repeated_passages(docs_df, window=2)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect_rows(deduplicated_df, "doc_id", "text")) == [
        (0, "a b"),
        (2, "c"),
        (3, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_passages(documents(spark, []))) == []


def test_sketch_has_no_false_negatives_and_few_false_positives():
    keys = (
        np.random.default_rng(0)
        .choice(1 << 31, 100_000, replace=False)
        .astype(np.uint32)
        << 1
    )
    entries = np.concatenate([keys[:100] | 1, keys[100:200], keys[100:]])
    is_repeated = substrings._estimate_repeated(entries)
    assert is_repeated[:300].all()
    assert is_repeated[300:].mean() < 0.02


def test_texts_are_shuffled_once(spark, sample_folder):
    assert (
        get_executed_plan(repeated_passages(spark, sample_folder)).count("FileScan")
        == 1
    )


def test_query_matches_reference_sql(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    expected = run_sql(folder, load_statement("llm/repeated_passages"))
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(repeated_passages(spark, folder), expected)
