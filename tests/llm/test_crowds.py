"""Tests for near-duplicate cluster cores: their similarity guarantee and the pairwise comparisons they avoid."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, words
from tests.llm.test_jaccard_join import (
    brute_force_jaccard_classes,
    run_jaccard_classes,
    apply_random_edits,
)
from tests.support.tables import assert_same_rows
from tricktally.llm import jaccard_join
from tricktally.llm.crowds import is_in_core

EDITS = st.sets(st.integers(0, 60), max_size=8)


@settings(deadline=None, database=None, max_examples=500)
@given(st.integers(9, 45), EDITS, EDITS, st.sampled_from([0.3, 0.5, 0.8, 0.9, 1.0]))
def test_all_pairs_in_core_meet_similarity_threshold(
    size, left_edits, right_edits, threshold
):
    centre = set(range(size))
    left = centre ^ left_edits
    right = centre ^ right_edits
    assert is_in_core(centre, centre, threshold)
    if is_in_core(left, centre, threshold) and is_in_core(right, centre, threshold):
        assert len(left & right) / len(left | right) >= threshold


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    original_with_candidates = jaccard_join._with_candidates
    member_counts = []

    def with_candidates_spy(members, forest):
        member_counts.append(members.count())
        return original_with_candidates(members, forest)

    monkeypatch.setattr(jaccard_join, "_with_candidates", with_candidates_spy)
    base_text = " ".join(words(150, seed=0))
    n_duplicates = 4_000
    rows = [
        (n, f"{base_text} visit{n}" if n < n_duplicates else " ".join(words(20, n)))
        for n in range(3 * n_duplicates)
    ]
    expected = [
        {
            "doc_id": n,
            "class_id": 0 if n < n_duplicates else n,
            "n_links": n_duplicates - 1 if n < n_duplicates else 0,
        }
        for n, _ in rows
    ]
    assert_same_rows(run_jaccard_classes(spark, rows), expected)
    assert member_counts[0] < n_duplicates


def test_links_within_between_and_outside_cores_are_counted_once(spark, as_if_large):
    rng = random.Random(2)
    base_words = words(212, seed=2)
    rows = [
        (100 + n, apply_random_edits(base_words[n % 2 * 12 :][:200], n % 5, rng))
        for n in range(150)
    ]
    rows += [
        (None, rows[1][1]),
        rows[2],
        *EDGE_CASE_ROWS[:7],
        *((300 + n, " " * n) for n in range(30)),
    ]
    assert_same_rows(
        run_jaccard_classes(spark, rows, block_texts=16),
        brute_force_jaccard_classes(rows),
    )
