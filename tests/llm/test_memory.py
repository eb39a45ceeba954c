"""Tests for the operators' off-heap memory usage."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import table
from tests.support.tables import settings
from tricktally.llm import arrays
from tricktally.llm.documents import annotate
from tricktally.llm.exact_dedup import drop_copies
from tricktally.llm.jaccard_join import drop_near_copies

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize("drop", [drop_copies, drop_near_copies])
def test_partition_of_long_texts_is_split_into_small_arrow_batches(
    spark, monkeypatch, drop
):
    def fill_with_size_check(texts, original_filled=arrays.filled):
        if texts.get_total_buffer_size() > 4 << 20:
            raise MemoryError(f"{texts.get_total_buffer_size()} bytes at once")
        return original_filled(texts)

    monkeypatch.setattr(arrays, "filled", fill_with_size_check)
    docs = spark.range(200, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(md5(string(id % 150)), 2000) AS text"
    )
    assert sorted(row.doc_id for row in drop(docs).select("doc_id").collect()) == list(
        range(150)
    )


@pytest.mark.parametrize(
    "own", [{}, {MAX_BATCH_BYTES_KEY: "1k"}, {MAX_BATCH_BYTES_KEY: "1g"}]
)
def test_oversized_texts_are_not_truncated_and_session_batch_size_is_preserved(
    spark, own
):
    docs = spark.range(3, numPartitions=1).selectExpr(
        "id AS doc_id", "concat(repeat('x', 3000000), id % 2) AS text"
    )
    with settings(spark, own):
        original_batch_size = spark.conf.get(MAX_BATCH_BYTES_KEY, None)
        assert sorted(
            row.doc_id for row in drop_copies(docs).select("doc_id").collect()
        ) == [0, 1]
        assert spark.conf.get(MAX_BATCH_BYTES_KEY, None) == original_batch_size


def test_no_texts_are_lost_when_bucket_ends_mid_batch(spark):
    docs = spark.range(900, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(md5(string(id % 700)), 100) AS text"
    )
    deduped_df = drop_copies(docs, bucket_bytes=1 << 19)
    assert sorted(row.doc_id for row in deduped_df.select("doc_id").collect()) == list(
        range(700)
    )


def test_worker_releases_memory_after_task_completes(spark, monkeypatch):
    retained_buffers, captured_funcs = [], []

    def allocate_buffers(texts):
        buffers = [b"x" * 50_000 + bytes([n % 256]) for n in range(3_000)]
        # Buffers that outlive the task fragment the heap, so the allocator does not release memory automatically.
        retained_buffers.extend(buffers[99::100])
        return [texts]

    def get_rss_bytes() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    def arrow_udf_spy(func, schema, original_arrow_udf=F.arrow_udf):
        captured_funcs.append(func)
        return original_arrow_udf(func, schema)

    monkeypatch.setattr(F, "arrow_udf", arrow_udf_spy)
    annotate(table(spark, [(1, "a")]), allocate_buffers, ["text"], "same string")
    batch = pa.array([{"text": "a"}])
    rss_before = get_rss_bytes()
    assert [result.to_pylist() for result in captured_funcs[0](iter([batch]))] == [
        [{"same": "a"}]
    ]
    assert get_rss_bytes() - rss_before < 40 << 20
