"""Tests for document sampling, filtering and annotation."""

from __future__ import annotations

import pyarrow.compute as pc
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)
from tests.support.tables import get_physical_plan, settings
from tricktally.llm.documents import (
    FILTER_WORDS,
    annotate,
    document_key,
    filter_kept_documents,
    sample_labelled_documents,
    prefilter_by_keys,
    join_documents,
    with_positions,
)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = table(spark, [(n, f"text {n}") for n in range(1_000)] * 2)
    labels = table(
        spark,
        [(n, n % 2 if n % 5 else None) for n in range(500, 3_000)],
        "doc_id long, label int",
    )
    first, second = (
        sorted(sample_labelled_documents(df, labels, 50, seed=0).collect())
        for df in (docs, docs.repartition(3))
    )
    assert first == second and len(set(first)) == 50
    assert all(row.label == int(row.text[5:]) % 2 for row in first)


def test_join_documents_returns_one_full_row_per_key_occurrence(spark):
    docs = make_edge_case_documents(spark)
    keys = docs.select(document_key().alias("key")).distinct()
    requested_keys = keys.selectExpr(
        "key", "explode(sequence(1, if(key.id = 20, 3, 1)))"
    )
    joined_df = join_documents(requested_keys, docs, document_key()).select("row.*")
    assert joined_df.dtypes == docs.dtypes
    expected = docs.collect() + docs.filter("doc_id = 20").take(1)
    assert sorted(map(repr, joined_df.collect())) == sorted(map(repr, expected))


def test_filter_on_annotation_evaluates_udf_once(spark):
    annotated_df = annotate(
        make_edge_case_documents(spark),
        lambda texts: [pc.utf8_length(texts)],
        ["text"],
        "size long",
        100,
    )
    assert [row.size for row in annotated_df.collect()] == [
        None if text is None else len(text) for _, text in EDGE_CASE_ROWS
    ]
    assert (
        get_physical_plan(annotated_df.filter("size > 3")).count(") ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize("filter_words", ["1", "100000"])
def test_kept_documents_are_returned_once_regardless_of_filter_saturation(
    spark, filter_words
):
    docs = with_conflicting_columns(
        table(spark, [*EDGE_CASE_ROWS, *((n, f"text {n}") for n in range(100, 500))])
    )
    keep_condition = "NOT doc_id % 4 <=> 3 AND text IS NOT NULL"
    keep_flags_df = docs.withColumn("key", document_key()).selectExpr(
        "key", f"{keep_condition} AS kept"
    )
    with settings(spark, {FILTER_WORDS.key: filter_words}):
        filtered_df = filter_kept_documents(docs, keep_flags_df)
        assert filtered_df.dtypes == docs.dtypes
        assert sorted(map(repr, filtered_df.collect())) == sorted(
            set(map(repr, docs.filter(keep_condition).collect()))
        )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    keyed_df = (
        spark.range(100_000)
        .selectExpr("id AS doc_id", "'x' AS text")
        .select(document_key().alias("key"))
    )
    filtered_df = prefilter_by_keys(keyed_df, keyed_df.filter("key.id % 10 = 0"))
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(key.id % 10 = 0)", "count_if(key.id % 10 > 0)"
    ).first()
    assert true_positives == 10_000 and false_positives < 200


def test_positions_follow_file_order_regardless_of_input_splits(spark, tmp_path):
    numbers_df = spark.range(0, 5_000, numPartitions=12).selectExpr(
        "id", "'mine' AS position", "'mine' AS _metadata"
    )
    numbers_df.write.parquet(str(tmp_path / "numbers"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        rows = with_positions(spark.read.parquet(str(tmp_path / "numbers"))).collect()
    assert sorted(map(tuple, rows)) == [(n, n, "mine") for n in range(5_000)]
