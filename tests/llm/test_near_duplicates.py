import random
from itertools import combinations

import numpy as np
import pytest

from reelwright.llm import hyperminhash
from reelwright.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from reelwright.llm.queries import near_duplicate_documents, read_table
from reelwright.runtime import Scratch
from tests.llm.support import (
    documents,
    random_words,
    min_id_per_component,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_rows


def brute_force(rows, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = [word.encode().lower() for word in words_of(text)]
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingles[doc_id] = {hash(tuple(words[start : start + 5])) for start in starts}
    edges = []
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                edges.append((left_id, right_id))
    min_ids = min_id_per_component(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), min_ids[doc_id], doc_id == min_ids[doc_id])
        for doc_id in shingles
    )


def make_near_duplicates(families, copies):
    """Generate copies with 0 to 8 words changed, so many pairs fall near the similarity threshold."""
    rng, texts = random.Random(0), []
    for family in range(families):
        for _ in range(copies):
            words = random_words(family, 200)
            for position in rng.sample(range(200), rng.randrange(9)):
                words[position] = f"edit{rng.randrange(3)}"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("percent", "segment_bytes"), [(85, 1 << 22), (85, 50_000), (80, 90_000)]
)
def test_groups_match_brute_force_regardless_of_segment_size(
    spark, percent, segment_bytes
):
    rows = make_near_duplicates(families=3, copies=110)
    groups_df = group_near_duplicates(
        documents(spark, rows), similarity=percent / 100, segment_bytes=segment_bytes
    )
    assert sorted(collect_rows(groups_df)) == brute_force(rows, percent)


def test_handles_transitive_matches_short_texts_and_exact_threshold(spark):
    chain_words = random_words(1, 400)
    boundary_words = random_words(2, 24)
    long_words = random_words(3, 200_000)
    texts = [" ".join(chain_words[start : start + 104]) for start in range(240, 0, -8)]
    texts += [
        " ".join(words)
        for words in (
            boundary_words,
            boundary_words[:21],
            boundary_words[4:],
            long_words,
            long_words[9:],
        )
    ]
    texts += [
        "One  two",
        "one TWO\n",
        "two one",
        "É",
        "é",
        None,
        None,
        "",
        " ",
        "a a a a a a",
        "a " * 5,
    ]
    rows = list(enumerate(texts))
    expected = brute_force(rows, 85)
    assert [row[2] for row in expected[29:35]] == [0, 30, 30, 32, 33, 33]
    groups_df = group_near_duplicates(documents(spark, rows), similarity=0.85)
    assert sorted(collect_rows(groups_df)) == expected


def test_handles_duplicate_and_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (2, "c d"),
        (3, "c d"),
        (None, "a b"),
        (4, "e"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    groups_df = group_near_duplicates(docs_df).orderBy("doc_id")
    assert collect_rows(groups_df, "component_id", "kept") == [
        (None, True),
        *[(1, True)] * 2,
        *[(1, False)] * 3,
        (4, True),
    ]
    deduplicated_df = drop_near_duplicates(docs_df).orderBy("doc_id")
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id") == [(None,), (1,), (1,), (4,)]


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(group_near_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize("size", [20, 400, 20_000])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_filter(size):
    num_pairs = 200_000 // size * 5
    overlap = size * 17 // 20
    hashes = np.random.default_rng(size).integers(
        1 << 64, size=(num_pairs, size), dtype=np.uint64
    )
    full_sketches, subset_sketches = (
        hyperminhash.sketch(
            hashes[:, :count].ravel(), np.repeat(np.arange(num_pairs), count), num_pairs
        )
        for count in (size, overlap)
    )
    band_width = hyperminhash.choose_band_width(0.85)
    band_keys = [
        hyperminhash.compute_band_keys(registers, band_width)
        for registers in (full_sketches, subset_sketches)
    ]
    assert (band_keys[0] == band_keys[1]).any(axis=1).all()
    assert not (band_keys[0][1:] == band_keys[1][:-1]).any()

    probabilities = hyperminhash.leading_zero_probabilities(np.array([size, overlap]))
    candidate_indices = np.array([1])
    estimates, registers_used = np.hstack(
        [
            hyperminhash.estimate_jaccard(
                np.stack(pair), probabilities, 0, candidate_indices
            )
            for pair in zip(full_sketches, subset_sketches)
        ]
    )
    assert estimates.mean() == pytest.approx(0.85, abs=0.01)
    assert hyperminhash.may_reach_threshold(estimates, registers_used, 0.85).all()


def test_collision_correction_removes_bias_for_disjoint_sets():
    num_sets, set_size = 600, 3_000
    hashes = np.random.default_rng(0).integers(
        1 << 64, size=num_sets * set_size, dtype=np.uint64
    )
    registers = hyperminhash.sketch(
        hashes, np.repeat(np.arange(num_sets), set_size), num_sets
    )
    probabilities = hyperminhash.leading_zero_probabilities(np.full(num_sets, set_size))
    raw, corrected = (
        np.concatenate(
            [
                hyperminhash.estimate_jaccard(registers, probs, i, np.arange(i))[0]
                for i in range(num_sets)
            ]
        ).mean()
        for probs in (0 * probabilities, probabilities)
    )
    assert raw > 1e-4
    assert abs(corrected) < raw / 10


def test_query_matches_brute_force(spark, sample_folder):
    rows = collect_rows(read_table(spark, sample_folder, "documents"), "doc_id", "text")
    assert sorted(
        collect_rows(near_duplicate_documents(spark, sample_folder))
    ) == brute_force(rows, 85)


def test_identical_rows_are_deduplicated_before_comparison(spark, monkeypatch):
    stored_row_counts = []
    original_table = Scratch.table

    def table_spy(scratch, df, *args):
        stored_df = original_table(scratch, df, *args)
        if "text" in stored_df.columns:
            stored_row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(Scratch, "table", table_spy)
    text = " ".join(random_words(1, 200, 300))
    docs_df = documents(spark, [(1, text)] * 40 + [(2, text + " more")])
    groups = collect_rows(group_near_duplicates(docs_df), "doc_id", "component_id")
    assert sorted(groups) == [(1, 1)] * 40 + [(2, 1)]
    assert stored_row_counts == [2]
