"""Tests for binary codes and embedding deduplication, checked against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from candlemill.llm.binary_codes import (
    RandomRotation,
    Sketcher,
    encode,
    estimate_inner_products,
    random_rotation_matrix,
)
from candlemill.llm.embedding_dedup import (
    EmbeddingSettings,
    find_near_duplicate_vectors,
)
from candlemill.llm.sign_bands import LshBanding, plan_bands
from candlemill.sources.literals import create_local_df
from tests.llm.corpus import as_if_large, with_conflicting_columns
from tests.support import assert_rows


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """For each unit vector, sample a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    components = np.arange(len(vectors))
    while not np.array_equal(
        updated := np.where(adjacency, components, len(vectors)).min(axis=1), components
    ):
        components = updated
    return [
        (i, int(adjacency[i].sum()) - 1, min_id, min_id == i)
        for i, min_id in enumerate(components.tolist())
    ]


def table(spark, rows):
    return create_local_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).coalesce(3)


def test_inner_product_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(0)
    vector = l2_normalize(rng.standard_normal((1, 48)) + 2)
    queries = np.concatenate(
        [sample_vectors_at_cosine(rng, vector, cosine) for cosine in (-0.5, 0.0, 0.9)]
    )
    rotations = [random_rotation_matrix(48, seed) for seed in range(1500)]
    trials = np.array(
        [
            estimate_inner_products(encode(2 * vector @ matrix), queries @ matrix)
            for matrix in rotations
        ]
    )
    errors = trials[:, 0, 0] - [-1.0, 0.0, 1.8]
    deviations = trials[:, 1, 0]
    assert np.abs(errors.mean(axis=0)).max() < 0.02
    assert (np.abs(errors) < 2.5 * deviations).mean(axis=0).min() > 0.98


@pytest.mark.parametrize("length", [48, 1500])
def test_sketch_cosine_estimates_are_unbiased_and_within_error_bounds(length):
    rng = np.random.default_rng(4)
    cosines = [-0.5, 0.0, 0.9, 1.0]
    vector = l2_normalize(rng.standard_normal((1, length)) + 2)
    queries = np.concatenate(
        [sample_vectors_at_cosine(rng, vector, cosine) for cosine in cosines]
    )
    sketchers = (Sketcher(length, seed) for seed in range(200))
    trials = np.array(
        [
            sketcher.cosines(sketcher.sketch(vector), sketcher.sketch(queries))
            for sketcher in sketchers
        ]
    )
    errors = trials[:, 0, 0] - cosines
    deviations = trials[:, 1, 0]
    assert np.abs(errors.mean(axis=0)).max() < 0.02
    assert (np.abs(errors) < 2.5 * deviations).mean() > 0.98


@pytest.mark.parametrize("length", [1, 130, 5001])
def test_rotation_preserves_inner_products_and_is_invertible(length):
    vectors = l2_normalize(np.random.default_rng(5).standard_normal((4, length)))
    rotation = RandomRotation(length, 0)
    rotated = rotation.apply(vectors)
    np.testing.assert_allclose(rotated @ rotated.T, vectors @ vectors.T, atol=1e-5)
    np.testing.assert_allclose(rotation.undo(rotated), vectors, atol=1e-5)


@pytest.mark.parametrize(
    ("length", "vectors"), [(64, 10**4), (64, 10**9), (768, 10**6)]
)
def test_lsh_bands_meet_target_miss_rate_across_dataset_sizes(length, vectors):
    rng = np.random.default_rng(6)
    sketcher = Sketcher(length, 0)
    bands = plan_bands(vectors, 1024, 0.9, 0.01)
    originals = l2_normalize(rng.standard_normal((4000, length)))
    sides = originals, sample_vectors_at_cosine(rng, originals, 0.9)
    left, right = (bands.buckets(sketcher.sketch(side)["bits"]) for side in sides)
    assert (left != right).all(axis=1).mean() < 0.015
    assert (left[1:] == left[:-1]).mean() < 3 * 1024 / vectors + 1e-5


def test_band_count_grows_sublinearly_and_zero_miss_rate_uses_one_bucket():
    bands_1m, bands_5m = (
        plan_bands(n_vectors, 1024, 0.9, 0.001).count
        for n_vectors in (10**6, 5 * 10**6)
    )
    assert bands_1m < bands_5m < 2 * bands_1m
    assert (
        plan_bands(10**6, 1024, 0.9, 0)
        == plan_bands(0, 1024, 0.9, 0.001)
        == LshBanding(1, 0)
    )


def test_high_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.standard_normal((2000, 64)))
    neighbors = [
        sample_vectors_at_cosine(rng, originals[:1000], 0.900001),
        sample_vectors_at_cosine(rng, originals[1000:], 0.899999),
    ]
    actual = find_near_duplicate_vectors(
        table(spark, enumerate(np.concatenate([originals, *neighbors]).tolist()))
    ).collect()
    link_counts = np.array([row.n_links for row in sorted(actual)]).reshape(2, 2, 1000)
    assert (
        link_counts[:, 0].mean() > 0.98
        and link_counts.max() == 1
        and not link_counts[:, 1].any()
    )


def test_skewed_bucket_split_into_small_blocks_counts_each_link_once(spark):
    rng = np.random.default_rng(2)
    centroid = np.repeat(l2_normalize(rng.standard_normal((1, 24))), 150, axis=0)
    chain = [l2_normalize(rng.standard_normal((1, 24)))]
    for _ in range(30):
        chain.append(sample_vectors_at_cosine(rng, chain[-1], 0.93))
    cluster = sample_vectors_at_cosine(rng, centroid, 0.945) * rng.uniform(
        0.1, 9, (150, 1)
    )
    unrelated = rng.standard_normal((200, 24))
    vectors = rng.permutation(
        np.concatenate([cluster, cluster[:20], centroid[:30], *chain, unrelated])
    )
    settings = EmbeddingSettings(block_vectors=25)
    with as_if_large(spark):
        assert_rows(
            find_near_duplicate_vectors(
                table(spark, enumerate(vectors.tolist())), settings
            ),
            brute_force_dedup(vectors),
        )


def test_finds_links_between_large_dense_clusters(spark):
    rng = np.random.default_rng(3)
    centroids = l2_normalize(rng.standard_normal((3, 1, 64)))
    neighbors = [
        sample_vectors_at_cosine(rng, centroid, cosine)
        for centroid, cosine in zip(centroids, (0.91, 0.93, 0.95))
    ]
    clusters = [
        sample_vectors_at_cosine(rng, np.repeat(centroid, 250, axis=0), 0.9999)
        for centroid in (*centroids, *neighbors)
    ]
    vectors = np.concatenate([*clusters, rng.standard_normal((2000, 64))])
    assert_rows(
        find_near_duplicate_vectors(table(spark, enumerate(vectors.tolist()))),
        brute_force_dedup(vectors),
    )


def test_pairs_are_counted_once_across_bands_and_split_buckets(spark):
    rng = np.random.default_rng(7)
    centroids = np.repeat(
        l2_normalize(rng.standard_normal((3, 40))), [120, 30, 2], axis=0
    )
    vectors = rng.permutation(
        np.concatenate(
            [
                sample_vectors_at_cosine(rng, centroids, 0.99),
                rng.standard_normal((150, 40)),
            ]
        )
    )
    settings = EmbeddingSettings(bucket_vectors=8, block_vectors=25)
    with as_if_large(spark):
        assert_rows(
            find_near_duplicate_vectors(
                table(spark, enumerate(vectors.tolist())), settings
            ),
            brute_force_dedup(vectors),
        )


def test_high_dimensional_vectors_match_only_vectors_of_same_dimension(spark):
    rng = np.random.default_rng(8)
    anchor = l2_normalize(rng.standard_normal((1, 50_001)))
    vectors = np.concatenate(
        [
            anchor,
            sample_vectors_at_cosine(rng, anchor, 0.91),
            sample_vectors_at_cosine(rng, anchor, 0.89),
        ]
    )
    actual = find_near_duplicate_vectors(
        table(spark, enumerate([*vectors.tolist(), [1.0, 2.0]]))
    )
    assert_rows(
        actual, [(0, 1, 0, True), (1, 1, 0, False), (2, 0, 2, True), (3, 0, 3, True)]
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    rows = [
        *enumerate(invalid, start=100),
        (1, [1.0, 0.0, 0.0, 0.0]),
        (2, [9.0, 3.0, 3.0, 1.0]),
        (3, [1.0, 0.0]),
    ]
    rows += [
        (4, [0.0, 1e300]),
        (5, [0.0, 1e-300]),
        (6, [2.0]),
        (6, [2.0]),
        (None, [3.0]),
        (None, [-1.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in (3, *range(100, 112))]
    expected += [(1, 1, 1, True), (2, 1, 1, False), (4, 1, 4, True), (5, 1, 4, False)]
    expected += [
        (6, 2, 6, True),
        (6, 2, 6, True),
        (None, 2, 6, False),
        (None, 0, None, False),
    ]
    assert_rows(
        find_near_duplicate_vectors(with_conflicting_columns(table(spark, rows))),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_table_without_valid_vectors(spark, rows):
    assert_rows(
        find_near_duplicate_vectors(table(spark, rows)),
        [(vec_id, 0, vec_id, True) for vec_id, _ in rows],
    )
