import math

import numpy as np
import pytest

from reelwright.llm.embeddings import group_similar_embeddings
from reelwright.llm.quantisation import fit_quantiser, learn_rotation, unit
from reelwright.llm.queries import embedding_duplicates, read_table
from reelwright.llm.recall import measure_link_recall
from reelwright.operators.frames import create_summary_df
from tests.llm.support import min_id_per_component, with_conflicting_columns
from tests.support import collect_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_vectors_df(spark, vectors):
    return create_summary_df(
        spark, enumerate(vectors.tolist()), VECTORS_SCHEMA
    ).repartition(3)


def brute_force(vectors):
    adjacency = unit(vectors) @ unit(vectors).T >= 0.9
    np.fill_diagonal(adjacency, False)
    min_ids = min_id_per_component(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), min_id, vec_id == min_id)
        for vec_id, min_id in min_ids.items()
    ]


def rotate_to_cosine(vectors, cosine, rng):
    """Return randomly rotated unit vectors with the given cosine similarity to the originals."""
    vectors, directions = unit(vectors), rng.standard_normal(vectors.shape)
    orthogonal = unit(
        directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize(("width", "offset"), [(64, 0.0), (200, 1.0), (8, 0.0)])
def test_finds_pairs_just_above_threshold_and_none_below(spark, width, offset):
    rng = np.random.default_rng(width)
    base = rng.standard_normal((900, width)) + offset
    vectors = np.vstack(
        [
            base,
            rotate_to_cosine(base[:600], 0.9001, rng),
            rotate_to_cosine(base[600:], 0.8999, rng),
        ]
    )
    groups_df = group_similar_embeddings(make_vectors_df(spark, vectors))
    actual_counts = np.array([row[1] for row in sorted(collect_rows(groups_df))])
    exact_counts = np.array([row[1] for row in brute_force(vectors)])
    assert (actual_counts <= exact_counts).all()
    assert actual_counts.sum() >= 0.95 * exact_counts.sum()

    recall = measure_link_recall(
        make_vectors_df(spark, vectors), groups_df, every=7, block_rows=100
    )
    assert recall == actual_counts[::7].sum() / exact_counts[::7].sum()


def test_large_duplicate_groups_are_counted_exactly_across_tiles(spark):
    rng = np.random.default_rng(0)
    centres = unit(rng.standard_normal((3, 32)))
    vectors = np.vstack(
        [
            np.repeat(centres[:1], 200, axis=0) * rng.uniform(0.5, 9, (200, 1)),
            rotate_to_cosine(np.repeat(centres[1:2], 300, axis=0), 0.999, rng),
            rotate_to_cosine(np.repeat(centres[1:2], 20, axis=0), 0.972, rng),
            rotate_to_cosine(np.repeat(centres[2:], 7, axis=0), 0.99, rng),
            rng.standard_normal((300, 32)),
        ]
    )[rng.permutation(827)]
    groups_df = group_similar_embeddings(
        make_vectors_df(spark, vectors), segment_rows=12
    )
    assert sorted(collect_rows(groups_df)) == brute_force(vectors)


def test_handles_edge_cases_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [*enumerate(invalid_vectors * 2), (None, [1.0, 1.0])]
    rows += [
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (21, [1e300, 1e300]),
        (22, [-1.0, -1.0]),
    ]
    rows += [(30, [1.0, 1.0, 0.0]), (31, [1e-300, 1e-300, 0.0]), (40, [1.0])]
    groups_df = group_similar_embeddings(
        with_conflicting_columns(create_summary_df(spark, rows, VECTORS_SCHEMA))
    )
    assert collect_rows(groups_df.orderBy("vec_id")) == [
        *((vec_id, 0, vec_id, True) for vec_id in [None, *range(12)]),
        (20, 1, 20, True),
        *[(21, 1, 20, False)] * 2,
        (22, 0, 22, True),
        (30, 1, 30, True),
        (31, 1, 30, False),
        (40, 0, 40, True),
    ]


def test_empty_input_returns_no_groups(spark):
    assert (
        collect_rows(
            group_similar_embeddings(create_summary_df(spark, [], VECTORS_SCHEMA))
        )
        == []
    )


def test_rotation_reduces_quantisation_error_and_bits_are_balanced():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((2_000, 16)) * np.geomspace(0.1, 3, 16)
    rotation = learn_rotation(points, rng)
    assert rotation @ rotation.T == pytest.approx(np.eye(16))
    random_rotation = np.linalg.qr(rng.standard_normal((16, 16))).Q
    assert np.abs(points @ rotation).sum() > np.abs(points @ random_rotation).sum()

    sample = unit(points + 2)
    bit_means = fit_quantiser(sample, 0.9, 8, 0.99).encode(sample).mean(axis=0)
    assert 0.35 < bit_means.min() and bit_means.max() < 0.65


def test_query_matches_brute_force(spark, sample_folder):
    rows = sorted(
        collect_rows(
            read_table(spark, sample_folder, "embeddings"), "vec_id", "embedding"
        )
    )
    expected = brute_force(np.array([vector for _, vector in rows]))
    assert sorted(collect_rows(embedding_duplicates(spark, sample_folder))) == expected
