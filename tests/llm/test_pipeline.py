"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, prose, table, with_conflicting_columns
from tricktally.sources import files
from tricktally.sources.scratch import get_scratch_dir

SCHEMA = "doc_id long, text string, source string"
# Synthetic documents: clean, toxic (with a placeholder insult), and exact and near duplicates of the first clean ones.
CLEAN = {n: prose(8, n) for n in range(200)}
TOXIC = {
    n: f"{prose(8, n)} {random.Random(n).choice(['blorg', 'idiot'])}"
    for n in range(200, 260)
}
DUPLICATES = {300 + n: CLEAN[n].replace(" ", "", 30) for n in range(10)}
NEAR_DUPLICATES = {400 + n: f"{CLEAN[n]} The end." for n in range(5, 15)}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN | TOXIC | DUPLICATES | NEAR_DUPLICATES
    docs = table(spark, [(n, text, "ab"[n % 2]) for n, text in texts.items()], SCHEMA)
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels = table(
        spark, [(n, int(n in TOXIC)) for n in texts if n % 3], "doc_id long, toxic int"
    )
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_pipeline_filters_deduplicates_mixes_and_tokenizes(spark, corpus_dir):
    rows = corpus_pipeline.run(spark, corpus_dir).collect()
    assert all(
        row.doc_id in CLEAN and row.lossless and row.n_pieces > 96 for row in rows
    )
    assert Counter(row.source for row in rows) == {"a": 67, "b": 133}
    assert {row.doc_id for row in rows if row.source == "b"} == set(range(1, 200, 2))
    rows.sort(key=lambda row: row.position)
    assert [row.position for row in rows] == list(range(200))
    assert all(
        {row.source for row in rows[start : start + 100]} == {"a", "b"}
        for start in range(100)
    )
    assert len({tuple(row.piece_ids) for row in rows}) == 200
    assert not [
        name
        for name in files.list_children(spark, get_scratch_dir(spark))
        if name.startswith(("stages", "copies"))
    ]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(("place", "left"), list(enumerate([14, 10, 10, 10, 14])))
def test_each_stage_handles_edge_case_rows(spark, corpus_dir, place, left, rows):
    docs = with_conflicting_columns(
        table(spark, [(*row, None) for row in rows], SCHEMA)
    )
    result = corpus_pipeline.STAGES[place][1](spark, docs, corpus_dir)
    output_rows = result.collect()
    assert len(output_rows) == (left if rows else 0)
    if place < len(corpus_pipeline.STAGES) - 1:
        assert result.dtypes == docs.dtypes
        assert set(map(repr, output_rows)) <= set(map(repr, docs.collect()))
