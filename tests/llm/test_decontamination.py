import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelwright.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from reelwright.llm.queries import benchmark_contamination, read_table
from reelwright.llm.tiling import find_greedy_tiles
from reelwright.llm.words import splitmix64
from reelwright.operators.frames import create_summary_df
from tests.llm.support import documents, random_words, with_conflicting_columns
from tests.support import collect_rows

TOKENS = st.lists(st.integers(1, 3), max_size=25)


def items(spark, rows):
    return create_summary_df(spark, rows, "item_id long, text string")


def brute_force(pattern, text, min_match):
    """Greedily tile the longest match (earliest on ties) until none reaches `min_match`."""
    pattern = [*pattern, "end"]
    text = [*text, "stop"]
    tiles = []
    while True:
        best = (0, 0, 0)
        for pattern_start in range(len(pattern)):
            for text_start in range(len(text)):
                length = 0
                while pattern[pattern_start + length] == text[text_start + length]:
                    length += 1
                best = (pattern_start, text_start, length) if length > best[2] else best
        pattern_start, text_start, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        pattern[pattern_start : pattern_start + length] = ["end"] * length
        text[text_start : text_start + length] = ["stop"] * length


@given(TOKENS, TOKENS, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(pattern, text, min_match):
    hashed = (splitmix64(np.array(tokens, np.uint64)) for tokens in (pattern, text))
    assert find_greedy_tiles(*hashed, min_match) == brute_force(
        pattern, text, min_match
    )


@pytest.mark.parametrize("broadcast_terms", [0, 10_000])
def test_matches_equal_brute_force_with_and_without_broadcast(spark, broadcast_terms):
    template = "which of the following is true".split()
    item_words = [
        template * (seed % 3 > 0) + random_words(seed, 3 + seed % 14, 7)
        for seed in range(40)
    ]
    doc_words = [
        random_words(100 + seed, seed, 7) + template * (seed % 2) for seed in range(70)
    ]
    expected = []
    for doc_id, doc in enumerate(doc_words):
        for item_id, item in enumerate(item_words):
            tiles = tuple(sorted(brute_force(item, doc, 3)))
            if (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.5:
                expected.append((doc_id, item_id, coverage, tiles))
    matches_df = find_benchmark_matches(
        documents(spark, map(" ".join, doc_words)),
        items(spark, enumerate(map(" ".join, item_words))),
        min_match=3,
        broadcast_terms=broadcast_terms,
    )
    assert 100 < len(expected) < 1_500
    assert sorted(collect_rows(matches_df)) == expected


def test_handles_reordered_passages_edge_cases_and_conflicting_columns(spark):
    item_words = random_words(1, 20)
    item_text = " ".join(item_words)
    texts = [
        " ".join([*item_words[15:], "and", *item_words[5:15], "so", *item_words[:5]])
        .upper()
        .replace(" ", ", "),
        " ".join(random_words(2, 300_000) + item_words[:10]),
        " ".join(item_words[:9] * 5),
        " ".join(reversed(item_words)),
        None,
        "",
        (6, "yes"),
        *[(7, item_text)] * 2,
        (None, item_text),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    rows = [
        (9, item_text),
        (9, item_text),
        (8, item_text),
        (1, None),
        (2, ""),
        (None, "yes"),
    ]
    benchmark_df = with_conflicting_columns(items(spark, rows))
    assert collect_rows(flag_contaminated(docs_df, benchmark_df).orderBy("doc_id")) == [
        (None, True, 2, 8, 1.0),
        (0, True, 2, 8, 1.0),
        (1, True, 2, 8, 0.5),
        *((doc_id, False, 0, None, None) for doc_id in range(2, 7)),
        *[(7, True, 2, 8, 1.0)] * 2,
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(collect_rows(clean_df, "doc_id")) == [
        (doc_id,) for doc_id in range(2, 7)
    ]


def test_handles_empty_documents_or_benchmark(spark):
    text = "a b c d e"
    assert (
        collect_rows(flag_contaminated(documents(spark, []), items(spark, [(1, text)])))
        == []
    )
    assert collect_rows(
        drop_contaminated(documents(spark, [text]), items(spark, []))
    ) == [(0, text)]


def test_query_flags_documents_containing_benchmark_items(spark, sample_folder):
    item_texts = [
        text
        for (text,) in collect_rows(
            read_table(spark, sample_folder, "benchmark"), "text"
        )
    ]
    docs = collect_rows(read_table(spark, sample_folder, "documents"), "doc_id", "text")
    contaminated_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in item_texts)
    }
    flags = dict(
        collect_rows(
            benchmark_contamination(spark, sample_folder), "doc_id", "contaminated"
        )
    )
    assert len(flags) == len(docs)
    assert contaminated_ids and all(flags[doc_id] for doc_id in contaminated_ids)
    assert sum(flags.values()) < 0.05 * len(docs)
