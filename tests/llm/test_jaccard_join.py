"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, table, with_conflicting_columns, words
from tests.support.tables import assert_same_rows, read_rows
from tricktally.llm import queries
from tricktally.llm.jaccard_join import drop_near_copies, jaccard_classes
from tricktally.llm.lsh_forest import DEPTH, DIGIT_BITS, Forest


def brute_force_jaccard_classes(
    rows: list[tuple], threshold: float = 0.8, width: int = 5
) -> list[dict]:
    token_lists = [(text or "").lower().encode().split() for _, text in rows]
    shingles = [
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        for tokens in token_lists
    ]
    link_counts = [0] * len(rows)
    classes = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= threshold:
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                classes[a] | classes[b],
            )
            for member in merged:
                classes[member] = merged
    class_ids = [
        min((rows[n][0] for n in members if rows[n][0] is not None), default=None)
        for members in classes
    ]
    return [
        {"doc_id": row[0], "class_id": class_id, "n_links": n}
        for row, class_id, n in zip(rows, class_ids, link_counts)
    ]


def run_jaccard_classes(spark, rows: list[tuple], **options):
    return jaccard_classes(
        with_conflicting_columns(table(spark, rows)), **options
    ).select("doc_id", "class_id", "n_links")


def apply_random_edits(base_words: list[str], n_edits: int, rng: random.Random) -> str:
    edit_positions = rng.sample(range(len(base_words)), n_edits)
    return " ".join(
        f"x{rng.randrange(3)}" if i in edit_positions else word
        for i, word in enumerate(base_words)
    )


def test_query_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    assert_same_rows(
        queries.jaccard_join(spark, sample_dir), brute_force_jaccard_classes(rows)
    )


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (40, f"{EDGE_CASE_ROWS[7][1]} end"), (41, " X ")], []],
    ids=["odd", "empty"],
)
def test_handles_edge_case_rows(spark, rows):
    assert_same_rows(
        run_jaccard_classes(spark, rows), brute_force_jaccard_classes(rows)
    )


def test_large_cluster_is_tiled_without_missing_or_duplicate_links(spark):
    rng = random.Random(0)
    base_words = words(120, seed=0)
    rows = [(n, apply_random_edits(base_words, n % 4, rng)) for n in range(300)]
    rows += [(n, " ".join(base_words[:90] + words(30, n))) for n in range(300, 400)]
    assert_same_rows(
        run_jaccard_classes(spark, rows, block_texts=40),
        brute_force_jaccard_classes(rows),
    )


def test_threshold_is_inclusive_and_classes_are_transitive(spark):
    tokens = [f"w{n}" for n in range(60)]
    # Adjacent 13-word windows share 8 of 10 shingles (exactly the threshold); 12-word windows share only 7 of 9.
    rows = [(n * 7 % 30, " ".join(tokens[n : n + 13])) for n in range(30)]
    rows += [(100 + n, " ".join(tokens[45 + n : 57 + n])) for n in range(2)]
    expected = brute_force_jaccard_classes(rows)
    assert {row["class_id"] for row in expected} == {0, 100, 101}
    assert_same_rows(run_jaccard_classes(spark, rows), expected)


def test_supports_custom_threshold_and_shingle_size(spark):
    rng = random.Random(1)
    rows = [(n, apply_random_edits(words(30, n % 10), n % 7, rng)) for n in range(80)]
    classes_df = run_jaccard_classes(
        spark, rows, forest=Forest(threshold=0.5, shingle_words=2, trees=48)
    )
    assert_same_rows(
        classes_df, brute_force_jaccard_classes(rows, threshold=0.5, width=2)
    )


def test_keeps_one_full_row_per_class(spark):
    text = " ".join(words(100, seed=1))
    docs = with_conflicting_columns(
        table(
            spark,
            [
                (None, text),
                (3, f"{text} a"),
                (2, f"b {text}"),
                (2, f"b {text}"),
                (9, "c"),
            ],
        )
    )
    deduped_df = drop_near_copies(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(row[:2] for row in deduped_df.collect()) == [
        (2, f"b {text}"),
        (9, "c"),
    ]


def test_prefix_collision_rate_matches_theoretical_probability():
    token_lists = [[f"w{n}-{i}" for i in range(104)] for n in range(500)]
    texts = pa.array(
        [" ".join(tokens[:length]) for tokens in token_lists for length in (104, 84)]
    )
    paths, sizes, probe_depths, _ = Forest().sign(texts)
    assert sizes.tolist() == [100, 80] * 500
    full_text_paths, truncated_text_paths = (
        paths.flatten().to_numpy().reshape(500, 2, -1).swapaxes(0, 1)
    )
    for depth in range(1, DEPTH + 1):
        assert np.mean(
            (full_text_paths ^ truncated_text_paths) >> DIGIT_BITS * (DEPTH - depth)
            == 0
        ) == pytest.approx(0.8**depth, abs=0.015)
    assert probe_depths.min() >= 5


def test_search_depth_decreases_to_reach_target_recall():
    assert [
        Forest(target_recall=recall).search_depth({})
        for recall in (0.99, 0.9999, 0.99999)
    ] == [7, 6, 5]
    assert Forest(target_recall=0.99).search_depth({7: 950, 4: 45, 1: 5}) == 4
    with pytest.raises(ValueError, match="cannot reach"):
        Forest(threshold=0.1, trees=4)


def test_probe_depth_adapts_per_text_to_reach_target_recall(spark):
    forest = Forest(target_recall=0.8, trees=4)
    token_lists = [[f"w{n}-{i}" for i in range(104)] for n in range(1_000)]
    rows = list(
        enumerate(
            " ".join(tokens[:length]) for tokens in token_lists for length in (104, 84)
        )
    )
    paths, _, probe_depths, steps = forest.sign(pa.array([text for _, text in rows]))
    assert len(set(steps)) > 5
    max_ignored_bits = DIGIT_BITS * (DEPTH - forest.search_depth(Counter(probe_depths)))
    ignored_bits = forest.ignored_bits(
        steps.reshape(-1, 2).max(axis=1, keepdims=True), np.arange(4)
    )
    full_text_paths, truncated_text_paths = (
        paths.flatten().to_numpy().reshape(-1, 2, 4).swapaxes(0, 1)
    )
    is_candidate = (
        (full_text_paths ^ truncated_text_paths)
        >> np.minimum(ignored_bits, max_ignored_bits)
        == 0
    ).any(axis=1)
    linked_rows = (
        run_jaccard_classes(spark, rows, forest=forest).filter("n_links > 0").collect()
    )
    assert {row.doc_id // 2 for row in linked_rows} == set(
        np.flatnonzero(is_candidate)
    ) and 0.8 < is_candidate.mean() < 0.95
