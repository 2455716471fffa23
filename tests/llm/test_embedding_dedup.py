from __future__ import annotations

import math

import numpy as np
import pytest

from tallyhouse.frames import create_small_df
from tallyhouse.llm import embedding_dedup, queries
from tallyhouse.llm.cliques import find_cliques
from tallyhouse.llm.embedding_dedup import embedding_components
from tallyhouse.llm.stable_hashes import PStableLSH
from tests.llm.corpora import brute_force_components, with_conflicting_columns
from tests.support import assert_matches_sql, assert_same_rows, collect_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def assert_matches_brute_force(
    spark, vectors: np.ndarray, labels: np.ndarray, block_size: int
):
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    components = brute_force_components(
        range(len(vectors)), lambda a, b: adjacency[a, b]
    )
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True)
    result_df = embedding_components(
        create_small_df(spark, rows, SCHEMA), within="label", block_size=block_size
    )
    expected = [
        (i, adjacency[i].sum() - 1, root, root == i) for i, root in components.items()
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_lsh_meets_target_miss_rate_at_threshold():
    rng = np.random.default_rng(1)
    lsh = PStableLSH.for_cosine(0.98, miss_rate=0.05)
    base, unrelated = (l2_normalize(rng.standard_normal((5000, 64))) for _ in range(2))
    orthogonal = l2_normalize(
        unrelated - base * (unrelated * base).sum(axis=1, keepdims=True)
    )
    similar = 0.98 * base + math.sqrt(1 - 0.98**2) * orthogonal
    hasher = lsh.hasher(64)
    assert 0.94 < (hasher(base) == hasher(similar)).any(axis=1).mean() < 0.98
    assert (hasher(base) == hasher(unrelated)).any(axis=1).mean() < 0.001


@pytest.mark.parametrize("block_size", [1024, 16])
def test_edge_counts_and_components_match_brute_force(spark, block_size):
    rng = np.random.default_rng(2)
    centroids = l2_normalize(rng.standard_normal((40, 32)))
    cluster_ids = np.r_[np.zeros(150, int), rng.integers(1, 40, 150)]
    clustered = centroids[cluster_ids] + rng.standard_normal((300, 32)) * 0.025
    angles = np.arange(20)[:, None] * 0.15
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    vectors = np.r_[clustered, clustered[[0] * 40], 7 * clustered[160:170], chain]
    labels = np.r_[rng.integers(0, 2, 350), np.zeros(20, int)]
    assert_matches_brute_force(spark, vectors, labels, block_size)


def test_cliques_with_duplicates_and_outliers_count_each_edge_once(spark):
    rng = np.random.default_rng(3)
    angles = rng.choice([0, 0.19, 1.5], (400, 1), p=[0.6, 0.15, 0.25])
    centroids = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    noise = rng.choice([0.003, 0.015, 0.03], (400, 1), p=[0.7, 0.15, 0.15])
    clustered = centroids + rng.standard_normal((400, 32)) * noise
    vectors = np.r_[clustered, clustered[:50], 1e-30 * clustered[50:60]]
    assert_matches_brute_force(spark, vectors, rng.integers(0, 2, len(vectors)), 16)


def test_tight_cluster_skips_pairwise_comparison(spark, monkeypatch):
    original_tiles = embedding_dedup._tiles
    tile_counts = []

    def spy_tiles(*args):
        tiles_df = original_tiles(*args)
        tile_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    vectors = 1 + np.random.default_rng(4).standard_normal((600, 32)) * 0.03
    assert_matches_brute_force(spark, vectors, np.zeros(600, int), 16)
    assert tile_counts == [0]


def test_clique_radius_is_half_threshold_angle_and_zero_centroid_has_no_clique(spark):
    radius = math.acos(0.98) / 2
    angles = [radius * factor for factor in (-1.01, -0.99, 0.99, 1.01)]
    rows = [
        (n, n + 1, [math.cos(a) * 1e300, math.sin(a) * 1e300], 0)
        for n, a in enumerate(angles)
    ]
    rows += [(8, 1, [1.0, 0.0], 1), (9, 1, [-1.0, 0.0], 1)]
    vectors_df = create_small_df(
        spark, rows, "id long, n_rows long, vector array<double>, crowd int"
    )
    assert_same_rows(
        collect_rows(find_cliques(vectors_df, 0.98)), [(1, 1, 3), (2, 1, 2)]
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 100)] + [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (1, None, 1),
        (2, [1e300, 2e300], 1),
        (3, [1.0, 2.0, 0.0], 1),
        (4, [1.0, 2.0], 2),
        (5, [1.0, 2.0], None),
        (6, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
    ]
    vectors_df = with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
    singletons = [(n, 0, n, True) for n in (3, 4, 5, 6, None, *range(100, 112))]
    actual = collect_rows(embedding_components(vectors_df, within="label"))
    assert_same_rows(actual, [(1, 1, 1, True), (2, 1, 1, False), *singletons])


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(create_small_df(spark, [], SCHEMA)).collect() == []


def test_sample_embedding_duplicates_match_sql(spark, corpus):
    result_df = queries.embedding_duplicates(spark, corpus)
    assert_matches_sql(
        result_df.dtypes,
        collect_rows(result_df),
        corpus,
        queries.EMBEDDING_DUPLICATES_SQL,
    )
