"""Test embedding near-duplicate detection against a brute-force reference, using synthetic vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.llm.corpus import table, with_conflicting_columns
from tests.support.tables import dying_once, read_rows
from tricktally.llm import embedding_dedup, queries
from tricktally.llm.embedding_dedup import SearchConfig, embedding_components
from tricktally.llm.quantiser import InvertedLists

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_unit_vectors(count: int, seed: int, width: int = 64) -> np.ndarray:
    return l2_normalize(np.random.default_rng(seed).normal(size=(count, width)))


def rotate_vectors(vectors: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    orthogonal = random_unit_vectors(len(vectors), seed, vectors.shape[1])
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    adjacency, labels = l2_normalize(vectors) @ l2_normalize(
        vectors
    ).T >= 0.9, np.arange(len(vectors))
    while (
        labels != (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        labels = min_labels
    return [
        (n, row.sum() - 1, labels[n], labels[n] == n) for n, row in enumerate(adjacency)
    ]


def embeddings(spark, vectors: np.ndarray):
    return table(spark, list(enumerate(vectors.tolist())), SCHEMA)


@pytest.mark.parametrize(("width", "n_lists"), [(64, 40), (7, 900)])
def test_index_probes_nearest_lists_and_bounds_distance_error(width, n_lists):
    vectors = random_unit_vectors(500, seed=1, width=width)
    index = InvertedLists.fit(
        vectors, n_lists, threshold=0.9, target_recall=0.99, seed=0
    )
    centroid_distances = np.linalg.norm(
        vectors[:, None] - index._centres(np.arange(n_lists)), axis=2
    )
    probed_distances = np.take_along_axis(
        centroid_distances, index.nearest_lists(vectors), axis=1
    )
    assert 1 < index.probes < n_lists
    assert probed_distances == pytest.approx(
        np.sort(centroid_distances, axis=1)[:, : index.probes], abs=1e-3
    )

    codes, errors = index.encode(vectors, np.full(500, 3))
    exact_distances = np.linalg.norm(vectors[:, None] - vectors[:50], axis=2)
    assert (
        np.abs(index.distances(vectors[:50], 3, codes) - exact_distances)
        <= errors[:, None] + 1e-4
    ).all()
    assert codes.shape[1] == math.ceil(width / 4)


def test_finds_pairs_just_above_threshold_without_false_positives(spark):
    originals = random_unit_vectors(2_000, seed=2)
    vectors = np.vstack(
        [
            originals,
            3 * rotate_vectors(originals[:1_500], 0.9001, 3),
            rotate_vectors(originals[1_500:], 0.8999, 4),
        ]
    )
    actual = sorted(
        embedding_components(
            embeddings(spark, vectors), SearchConfig(sample_rows=1_000)
        ).collect()
    )
    link_counts, expected_counts = (
        np.array([row[1] for row in rows])
        for rows in (actual, brute_force_dedup(vectors))
    )
    assert (link_counts <= expected_counts).all()
    assert link_counts.sum() >= 0.97 * expected_counts.sum() == 0.97 * 3_000


def test_clusters_chains_and_duplicates_in_small_tiles_match_brute_force(
    spark, as_if_large
):
    centre = random_unit_vectors(1, seed=5)
    angles = np.arange(12)[:, None] * 0.24
    loose_cluster, dense_cluster = (
        rotate_vectors(np.repeat(centre, 150, axis=0), cosine, seed)
        for seed, cosine in enumerate([0.95, 0.99])
    )
    chain = np.cos(angles) * np.eye(64)[0] + np.sin(angles) * np.eye(64)[1]
    duplicates = np.repeat(loose_cluster[:2], 90, axis=0)
    vectors = np.random.default_rng(6).permutation(
        np.vstack(
            [
                loose_cluster,
                dense_cluster,
                chain,
                duplicates,
                random_unit_vectors(99, seed=7),
            ]
        )
    )
    config = SearchConfig(target_recall=1, block_rows=32)
    assert sorted(
        embedding_components(dying_once(embeddings(spark, vectors)), config).collect()
    ) == brute_force_dedup(vectors)


def test_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    def tiles_spy(*args, original_tiles=embedding_dedup._tiles):
        tile_row_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    tile_row_counts = []
    cluster = rotate_vectors(
        np.repeat(random_unit_vectors(1, seed=8), 3_000, axis=0), 0.99, seed=9
    )
    monkeypatch.setattr(embedding_dedup, "_tiles", tiles_spy)
    components_df = embedding_components(
        embeddings(spark, cluster), SearchConfig(block_rows=16)
    )
    assert sorted(components_df.collect()) == [
        (n, 2_999, 0, n == 0) for n in range(3_000)
    ]
    assert tile_row_counts == [0]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e200, 1e199]),
        (21, [1e-200]),
        (21, [1e-200]),
        (None, [1.0, 0.0, 0.1]),
    ]
    rows += [(None, [0.0, 1.0]), (22, [-1.0, 0.0]), (23, [0.0] * 999 + [1.0])]
    actual = embedding_components(
        with_conflicting_columns(table(spark, rows, SCHEMA)).selectExpr(
            "*", "1 AS node"
        )
    ).collect()
    expected = [(n, 0, n, True) for n in [*range(12), 22, 23, None]]
    expected += [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(table(spark, [], SCHEMA)).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    expected = brute_force_dedup(np.array([row["embedding"] for row in rows]))
    expected_with_ids = [
        (rows[n]["vec_id"], n_links, rows[root]["vec_id"], is_kept)
        for n, n_links, root, is_kept in expected
    ]
    assert (
        sorted(queries.embedding_dedup(spark, sample_dir).collect())
        == expected_with_ids
    )
