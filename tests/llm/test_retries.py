"""Tests that task retries, such as after executor loss, do not change results."""

from __future__ import annotations

import pytest

from tests.support.tables import assert_same_rows, dying_once, collect_dicts
from tricktally.llm.exact_dedup import find_copies
from tricktally.llm.jaccard_join import jaccard_classes
from tricktally.llm.line_dedup import drop_repeated_chunks
from tricktally.llm.mixing import cyclic_weights, mix_sources
from tricktally.llm.queries import read_table


def mixed(docs):
    return mix_sources(docs, cyclic_weights(docs)).whole_documents(docs)


@pytest.mark.parametrize(
    "operator", [find_copies, jaccard_classes, drop_repeated_chunks, mixed]
)
def test_task_retries_do_not_change_results(spark, data_root, operator):
    docs = read_table(spark, str(data_root / "sf0.001"), "documents")
    assert_same_rows(operator(dying_once(docs)), collect_dicts(operator(docs)))
