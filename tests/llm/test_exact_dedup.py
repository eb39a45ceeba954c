"""Test Grace hash deduplication against dictionary-based and SQL reference implementations."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from contextlib import contextmanager

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support.tables import assert_matches_sql, assert_same_rows
from tricktally.llm import exact_dedup, queries
from tricktally.llm.exact_dedup import drop_copies, find_copies, find_first_occurrences
from tricktally.reference_sql import read_reference_sql
from tricktally.sources.scratch import spill_files

WHITESPACE_VARIANTS = [
    (31, "a b"),
    (30, "ab"),
    (33, "a\x0b\x0cb"),
    (32, "\ra\tb"),
    (34, "a\u00a0b"),
    (None, " a b"),
    (35, "A b"),
]


def reference_exact_dedup(rows: list[tuple]) -> list[dict]:
    groups = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups[b"".join((text or "").encode().split())].append(doc_id)
    return [
        {
            "doc_id": doc_id,
            "keep_id": ids[0],
            "group_size": len(ids),
            "kept": rank == 0,
            "text_sha256": hashlib.sha256(content).hexdigest(),
        }
        for content, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, sample_dir),
        read_reference_sql(queries.exact_dedup),
        sample_dir,
    )


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + WHITESPACE_VARIANTS, []], ids=["odd", "empty"]
)
def test_handles_edge_case_rows(spark, rows):
    assert_same_rows(
        find_copies(with_conflicting_columns(table(spark, rows))).drop("key"),
        reference_exact_dedup(rows),
    )


def test_oversized_buckets_are_repartitioned(spark, monkeypatch):
    spill_counts = []

    @contextmanager
    def spill_files_spy(*args):
        with spill_files(*args) as spill:
            levels = []
            yield lambda df: levels.append(spill(df)) or levels[-1]
            spill_counts.extend(level.count() for level in levels)

    monkeypatch.setattr(exact_dedup, "spill_files", spill_files_spy)
    rows = [
        (n, prose(1, n % 400 if n % 3 else 0) + " " * (n % 5)) for n in range(1_200)
    ]
    rows += [(2_000 + n, prose(40, 1)) for n in range(5)]
    assert_same_rows(
        find_copies(table(spark, rows), bucket_bytes=1_500).drop("key"),
        reference_exact_dedup(rows),
    )
    assert len(spill_counts) > 3 and spill_counts == sorted(spill_counts, reverse=True)


def test_hash_table_resolves_collisions_by_comparing_contents():
    contents = [b"a", b"b", b"a", b"", b"b", b"ab"]
    assert find_first_occurrences(
        contents, [12] * 6, order=[4, 0, 1, 2, 3, 5]
    ).tolist() == [0, 4, 0, 3, 4, 5]


def test_keeps_one_full_row_per_duplicate_group(spark):
    docs = make_edge_case_documents(spark)
    deduped_df = drop_copies(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        {"doc_id": row["doc_id"], "key": "mine"}
        for row in reference_exact_dedup(EDGE_CASE_ROWS)
        if row["kept"]
    ]
    assert_same_rows(deduped_df.select("doc_id", "key"), expected)
