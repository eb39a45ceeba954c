"""Tests for impact-ordered top-k search against brute-force inner products."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import table, with_conflicting_columns
from tests.support.tables import assert_matches_sql
from tricktally.llm import queries
from tricktally.llm.top_k import ImpactIndex, quantise, top_inner_products
from tricktally.reference_sql import read_reference_sql

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
MAX_LONG = 2**63 - 1


def brute_force_top_k(vectors: dict, query: list, query_id: int, k: int) -> list[tuple]:
    scores = {
        vec_id: sum(a * b for a, b in zip(query, vector))
        for vec_id, vector in vectors.items()
        if vec_id != query_id
    }
    saturated = (
        (vec_id, max(-MAX_LONG, min(score, MAX_LONG)))
        for vec_id, score in scores.items()
    )
    return sorted(saturated, key=lambda hit: (-hit[1], hit[0]))[:k]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.top_k_search(spark, sample_dir),
        read_reference_sql(queries.top_k_search),
        sample_dir,
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.integers(0, 10**6),
    st.integers(0, 400),
    st.integers(1, 12),
    st.sampled_from([1, 3, 200, 10**4, 10**10]),
)
def test_index_search_matches_brute_force(seed, num_rows, dim, max_value):
    rng = np.random.default_rng(seed)
    shape = (num_rows + 1, dim)
    query, *vectors = rng.integers(-max_value, max_value + 1, shape) * (
        rng.random(shape) < 0.7
    )
    ids = rng.permutation(num_rows)
    vectors = np.reshape(vectors, (num_rows, dim)).astype(np.int64)
    k = 1 + seed % 4
    top_ids, scores, _ = ImpactIndex(ids, vectors).search(query, k, excluded=0)
    assert list(zip(top_ids, scores)) == brute_force_top_k(
        dict(zip(ids, vectors.tolist())), query.tolist(), 0, k
    )


def test_search_terminates_early_once_top_k_is_determined():
    vectors = (
        np.random.default_rng(0).exponential(size=(5_000, 16)) ** 2 * 100
    ).astype(np.int64) + 100
    query = 2 ** np.arange(16)
    top_ids, _, postings_read = ImpactIndex(np.arange(5_000), vectors).search(
        query, 10, excluded=-1
    )
    assert top_ids.tolist() == np.argsort(-(vectors @ query))[:10].tolist()
    assert postings_read <= vectors.size / 2


def test_search_skips_a_third_of_postings_for_dense_signed_vectors():
    vectors = np.floor(128 * np.random.default_rng(0).normal(size=(5_000, 64))).astype(
        np.int64
    )
    index = ImpactIndex(np.arange(5_000), vectors)
    for query_id in range(20):
        top_ids, scores, postings_read = index.search(
            vectors[query_id], 10, excluded=query_id
        )
        assert (
            scores.tolist()
            == sorted(np.delete(vectors @ vectors[query_id], query_id), reverse=True)[
                :10
            ]
        )
        assert (vectors[top_ids] @ vectors[query_id] == scores).all()
        assert postings_read <= vectors.size * 2 / 3


def test_handles_edge_case_rows_across_shards_and_blocks(spark):
    valid_rows = [(n, [n % 7 / 4, -(n % 3) / 2]) for n in range(60)] + [
        (60, []),
        (61, [-0.0001]),
        (-62, [1.0, 2.0, 3.0]),
    ]
    invalid_rows = [
        (70, None),
        (71, [None, 1.0]),
        (72, [math.nan]),
        (73, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors = quantise(
        with_conflicting_columns(
            table(spark, valid_rows + invalid_rows + valid_rows[:5], EMBEDDINGS_SCHEMA)
        )
    )
    quantised = {
        vec_id: [math.floor(1024 * x) for x in embedding]
        for vec_id, embedding in valid_rows
    }
    expected = [
        (query_id, rank, *hit)
        for query_id, query in quantised.items()
        for rank, hit in enumerate(
            brute_force_top_k(quantised, query, query_id, 4), start=1
        )
    ]
    actual = top_inner_products(
        vectors, with_conflicting_columns(vectors), k=4, shard_rows=3, block_rows=20
    )
    assert sorted(map(tuple, actual.collect())) == sorted(expected)


@pytest.mark.parametrize("rows", [0, 1, 3])
def test_handles_fewer_than_k_vectors(spark, rows):
    vectors = quantise(
        table(spark, [(n, [1.0]) for n in range(rows)], EMBEDDINGS_SCHEMA)
    )
    assert top_inner_products(vectors, vectors).count() == rows * max(rows - 1, 0)
