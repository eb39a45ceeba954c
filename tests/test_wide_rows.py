"""Tests that wide rows are deduplicated in partitions of bounded size. All rounds are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.support.made_up import make_round_rows
from tests.support.tables import assert_same_rows, settings, write_table
from tricktally.plans.archive import merge_reruns
from tricktally.settings import TASK_ROWS
from tricktally.sources.stored import StoredTable


def test_merge_deduplicates_with_bounded_partition_size(spark, tmp_path, monkeypatch):
    def write_spy(table, step, rows, original_write=StoredTable.write):
        max_partition_sizes.append(
            max(n for _, n in rows.groupBy(F.spark_partition_id()).count().collect())
        )
        original_write(table, step, rows)

    rounds = [row for game_id in range(100) for row in make_round_rows(game_id)]
    reruns = [
        row
        for game_id in range(50, 100)
        for row in make_round_rows(game_id, scores=(0, 100), run_no=1)
    ]
    max_partition_sizes = []
    tables = {"rounds": rounds * 2, "rerun_rounds": reruns * 2}
    paths = [
        write_table(tmp_path / f"{name}.parquet", name, rows)
        for name, rows in tables.items()
    ]
    monkeypatch.setattr(StoredTable, "write", write_spy)
    with settings(spark, {TASK_ROWS.key: "50"}):
        merged = merge_reruns(spark, *paths, str(tmp_path / "archive"))
    assert_same_rows(merged, [{**row, "run_no": 0} for row in rounds[:200]] + reruns)
    assert len(max_partition_sizes) == 2 and max(max_partition_sizes) <= 50
