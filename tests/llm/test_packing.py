from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from reelwright.llm.packing import (
    find_optimal_bucket_lengths,
    fill_batches,
    gather_batches,
    plan_batches,
)
from reelwright.llm.queries import length_bucketed_batches, read_table
from reelwright.llm.tokens import Tokenizer
from tests.llm.support import documents, random_words, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

SMALL_BATCH_OPTIONS = {"max_length": 64, "buckets": 4, "token_budget": 200}
PAD_TOKEN_ID = 50_256


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


def total_padding(histogram, bounds):
    length_counts = [
        (length, count) for length, count in enumerate(histogram) if length and count
    ]
    return sum(
        count * (min(b for b in bounds if b >= length) - length)
        for length, count in length_counts
    )


@given(st.lists(st.integers(0, 9), min_size=1, max_size=13), st.integers(1, 5))
def test_bucket_lengths_minimise_padding(histogram, num_buckets):
    bounds = find_optimal_bucket_lengths(np.array(histogram), num_buckets).tolist()
    lengths = [length for length, count in enumerate(histogram) if length and count]
    assert len(bounds) == min(num_buckets, len(lengths))
    candidates = combinations(lengths[:-1], max(len(bounds) - 1, 0))
    min_padding = min(
        total_padding(histogram, [*candidate, *lengths[-1:]])
        for candidate in candidates
    )
    assert total_padding(histogram, bounds) == min_padding


def test_batches_respect_token_budget_and_round_trip_texts(spark, tokenizer):
    rows = [
        (seed, " ".join(random_words(seed, seed % 70)) + " é😀\n")
        for seed in range(200)
    ]
    docs_df = documents(spark, rows)
    plan_df = plan_batches(docs_df, tokenizer, **SMALL_BATCH_OPTIONS)
    assert_same_rows(
        plan_df,
        plan_batches(documents(spark, rows[::-1]), tokenizer, **SMALL_BATCH_OPTIONS),
    )

    batches = {
        row[0]: row[1:]
        for row in collect_rows(fill_batches(docs_df, plan_df, tokenizer, PAD_TOKEN_ID))
    }
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for lengths, sequences in batches.values():
        (padded_length,) = set(map(len, sequences))
        assert len(sequences) * padded_length <= 200
        assert all(
            set(tokens[length:]) <= {PAD_TOKEN_ID}
            for length, tokens in zip(lengths, sequences)
        )
        partial_batch_counts[padded_length] += (
            len(sequences) + 1
        ) * padded_length <= 200
    assert len(partial_batch_counts) == 4 and max(partial_batch_counts.values()) <= 1

    tokens_by_doc = defaultdict(list)
    for doc_id, _, batch_id, slot in sorted(
        collect_rows(plan_df, "doc_id", "piece", "batch_id", "slot")
    ):
        lengths, sequences = batches[batch_id]
        tokens_by_doc[doc_id] += sequences[slot][: lengths[slot]]
    assert [
        (doc_id, tokenizer.encoding.decode(tokens))
        for doc_id, tokens in tokens_by_doc.items()
    ] == rows


def test_handles_edge_cases_and_conflicting_columns(spark, tokenizer):
    docs_df = with_conflicting_columns(
        documents(spark, [None, "", (2, "a"), (2, "a"), (None, "a b")])
    )
    plan_df = plan_batches(docs_df, tokenizer, **SMALL_BATCH_OPTIONS)
    assert collect_rows(
        plan_df.orderBy("doc_id", "slot"), "doc_id", "n_tokens", "batch_id", "slot"
    ) == [
        (None, 2, 1, 0),
        (0, 0, None, None),
        (1, 0, None, None),
        (2, 1, 0, 0),
        (2, 1, 0, 1),
    ]
    batches_df = fill_batches(docs_df, plan_df, tokenizer, PAD_TOKEN_ID)
    assert sorted(collect_rows(batches_df, "batch_id", "lengths")) == [
        (0, (1, 1)),
        (1, (2,)),
    ]


def test_gather_batches_matches_fill_batches(spark, tokenizer):
    docs_df = documents(
        spark, [None, " ".join(random_words(1, 90)), (2, "a"), (2, "a"), (None, "a b")]
    )
    plan_df = plan_batches(docs_df, tokenizer, **SMALL_BATCH_OPTIONS)
    batches_df = fill_batches(
        docs_df, plan_df.drop("token_ids"), tokenizer, PAD_TOKEN_ID
    )
    assert sorted(collect_rows(gather_batches(plan_df, PAD_TOKEN_ID))) == sorted(
        collect_rows(batches_df)
    )


@pytest.mark.parametrize("texts", [["a b"], ["a b", "c d e"]])
def test_fill_batches_raises_on_missing_or_changed_document(spark, tokenizer, texts):
    plan_df = plan_batches(
        documents(spark, ["a b", "c d"]), tokenizer, **SMALL_BATCH_OPTIONS
    ).drop("token_ids")
    with pytest.raises(SparkRuntimeException, match="document 1 is missing or changed"):
        fill_batches(
            documents(spark, texts), plan_df, tokenizer, PAD_TOKEN_ID
        ).collect()


@pytest.mark.parametrize("texts", [[], [None]])
def test_input_without_tokens_produces_no_batches(spark, tokenizer, texts):
    plan_df = plan_batches(documents(spark, texts), tokenizer)
    assert collect_rows(plan_df, "batch_id") == [(None,)] * len(texts)


def test_encodes_very_long_texts_without_truncation(tokenizer):
    text = "  \n".join(" ".join(random_words(seed, 900)) for seed in range(90))
    assert tokenizer.encode(text) == tokenizer.encoding.encode_ordinary(text)
    whitespace_text = " " * 2_000_000 + "x"
    assert (
        tokenizer.encoding.decode(tokenizer.encode(whitespace_text)) == whitespace_text
    )


def test_query_packs_all_tokens_with_low_padding_overhead(
    spark, sample_folder, tokenizer
):
    texts = collect_rows(read_table(spark, sample_folder, "documents"), "text")
    plan_df = length_bucketed_batches(spark, sample_folder)
    total_tokens, total_padded_length = np.sum(
        collect_rows(plan_df, "n_tokens", "padded_length"), axis=0
    )
    assert total_tokens == sum(len(tokenizer.encode(text)) for (text,) in texts)
    assert total_padded_length < 1.1 * total_tokens
