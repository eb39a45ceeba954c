"""Tests for source mixing: targets against an iterative reallocation reference, and schedule invariants."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, table, with_conflicting_columns, words
from tests.support.tables import get_physical_plan, read_rows, settings
from tricktally.llm import mixing, queries
from tricktally.llm.mixing import cyclic_weights, golden_stride, mix_sources

SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"
SKEWED_ROWS = [
    (n, " ".join(words(5 + n % 40, n)), "hot" if n % 3 else f"s{n % 4}")
    for n in range(400)
]


def reference_source_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    capped_targets = {}
    while weights:
        words_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            break
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]
    return capped_targets | {
        source: weight * words_per_weight for source, weight in weights.items()
    }


def assert_usage_matches_targets(usage: list, rows: list[tuple]) -> None:
    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in usage) == Counter(
        doc_sizes
    )
    sizes = defaultdict(int)
    sampled_words = defaultdict(int)
    for row in usage:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_source_targets(sizes)
    assert sampled_words == pytest.approx(targets, abs=0.5)
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = row.target / max(row.source_size, 1)
        assert (
            row.taken <= 3 * row.size and abs(row.taken - epochs * row.size) <= row.size
        )


def test_query_meets_targets_without_python_udfs(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_rows(sample_dir, "documents")
    ]
    usage = queries.source_mix(spark, sample_dir)
    assert_usage_matches_targets(usage.collect(), rows)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(usage)
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, EDGE_CASE_ROWS[:3], []], ids=["odd", "wordless", "empty"]
)
def test_handles_edge_case_rows(spark, rows):
    rows = [(*row, ["é", None, "Z", "", "a"][n % 5]) for n, row in enumerate(rows)]
    rows += rows[8:9]
    docs = with_conflicting_columns(table(spark, rows, SCHEMA))
    assert_usage_matches_targets(
        mix_sources(docs, cyclic_weights(docs)).usage().collect(), rows
    )


def test_schedule_has_equal_sized_blocks_and_balanced_prefixes(spark):
    docs = table(spark, SKEWED_ROWS, SCHEMA)
    blocks = defaultdict(list)
    for span in sorted(
        mix_sources(docs, cyclic_weights(docs), block_words=16).schedule.collect()
    ):
        assert span.position == sum(previous.words for previous in blocks[span.slot])
        assert span.first_word + span.words <= len(SKEWED_ROWS[span.doc_id][1].split())
        blocks[span.slot].append(span)
    assert list(blocks) == list(range(len(blocks)))
    assert all(len({span.source for span in spans}) == 1 for spans in blocks.values())
    sources = [spans[0].source for spans in blocks.values()]
    for source, count in Counter(sources).items():
        sizes = [
            sum(span.words for span in spans)
            for spans in blocks.values()
            if spans[0].source == source
        ]
        assert set(sizes[:-1]) == {16}
        assert (
            max(
                abs(sources[:n].count(source) - n * count / len(sources))
                for n in range(len(sources))
            )
            < 4
        )


def test_schedule_depends_on_seed_not_partitioning(spark):
    docs = table(spark, SKEWED_ROWS, SCHEMA)
    weights = table(spark, [("hot", 1.0), ("s0", 0.2), ("none", 9.0)], WEIGHTS_SCHEMA)

    def collect_schedule(df, seed):
        return sorted(
            mix_sources(df, weights, share=0.3, block_words=50, seed=seed)
            .schedule.drop("row")
            .collect()
        )

    baseline = collect_schedule(docs, seed=0)
    assert {span.source for span in baseline} == {"hot", "s0"}
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert (
            baseline
            == collect_schedule(docs.repartition(5), seed=0)
            != collect_schedule(docs, seed=1)
        )


def test_whole_document_repeat_counts_match_usage(spark):
    docs = with_conflicting_columns(table(spark, SKEWED_ROWS, SCHEMA))
    mix = mix_sources(docs, cyclic_weights(docs))
    mixed = mix.whole_documents(docs)
    assert mixed.dtypes == docs.dtypes
    expected = Counter(
        {row.doc_id: int(row.taken / row.size + 0.5) for row in mix.usage().collect()}
    )
    assert Counter(row.doc_id for row in mixed.collect()) == expected and set(
        expected.values()
    ) == {0, 1, 2, 3}


@pytest.mark.parametrize(
    ("stride", "is_even"), [(golden_stride, True), (lambda num_slots: 1, False)]
)
def test_golden_stride_balances_sources_in_whole_document_order(
    spark, monkeypatch, stride, is_even
):
    monkeypatch.setattr(mixing, "golden_stride", stride)
    docs = table(spark, SKEWED_ROWS, SCHEMA)
    mix = mix_sources(docs, cyclic_weights(docs), block_words=16)
    rows = mix.whole_documents(docs).collect()
    first_slots = dict(mix.usage().select("doc_id", "first_slot").collect())
    slots = [
        first_slots[doc_id] for doc_id in dict.fromkeys(row.doc_id for row in rows)
    ]
    assert slots == sorted(slots)
    sizes = np.array([len(row.text.split()) for row in rows])
    hot_cumsum = np.cumsum(sizes * [row.source == "hot" for row in rows])
    assert (
        np.abs(hot_cumsum - sizes.cumsum() * hot_cumsum[-1] / sizes.sum()).max() < 120
    ) == is_even


def test_golden_stride_generates_permutation_of_slots():
    for num_slots in range(300):
        stride = golden_stride(num_slots)
        assert sorted(slot * stride % num_slots for slot in range(num_slots)) == list(
            range(num_slots)
        )
    assert golden_stride(10**12) / 10**12 == pytest.approx(0.6180339887)
