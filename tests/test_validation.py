"""Tests for per-task data volume during archive validation. All rounds are synthetic."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.made_up import make_round_rows, make_seat_row
from tests.support.tables import (
    assert_same_rows,
    get_physical_plan,
    settings,
    write_table,
)
from tricktally.archive.validation import broken_rules
from tricktally.plans import archive
from tricktally.settings import TASK_ARCHIVE_BYTES, TASK_ROWS, overridden
from tricktally.sources.tables import save

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def validate(spark, tmp_path):
    """Validate rows using Spark's default of one open output file at a time."""

    def run(rows: list[dict]):
        return archive.validate_rounds(
            spark, write_table(tmp_path / "in.parquet", "rounds", rows), str(tmp_path)
        )

    with settings(spark, {MAX_WRITERS_KEY: "0"}):
        yield run


@pytest.mark.parametrize(
    ("threshold", "join"), [("10m", "BroadcastHashJoin"), ("-1", "ShuffledHashJoin")]
)
def test_archive_is_joined_and_written_without_sort(
    spark, validate, monkeypatch, threshold, join
):
    def save_spy(df, path, partition_by=()):
        if partition_by:
            df.collect()
            plans.append(
                (
                    get_physical_plan(df).partition("Initial Plan")[0],
                    int(spark.conf.get(MAX_WRITERS_KEY)),
                )
            )
        return save(df, path, partition_by)

    plans = []
    monkeypatch.setattr(archive, "save", save_spy)
    with settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        validate([row for game_id in range(50) for row in make_round_rows(game_id)][1:])
    [(plan, max_writers)] = plans
    assert re.search(f"{join} LeftOuter BuildRight", plan) and "Sort" not in plan
    assert max_writers > 2


def test_join_parallelism_scales_with_violation_count(spark, validate, monkeypatch):
    def save_spy(df, path, partition_by=()):
        if partition_by:
            rounds_per_partition.extend(
                n
                for _, n in df.groupBy(F.spark_partition_id())
                .agg(F.count("rules"))
                .collect()
            )
        return save(df, path, partition_by)

    rounds_per_partition = []
    monkeypatch.setattr(archive, "save", save_spy)
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(
        spark, {BROADCAST_THRESHOLD_KEY: "-1", TASK_ROWS.key: "50", **no_coalesce_conf}
    ):
        validate([make_seat_row(game_id) for game_id in range(400)])
    assert sum(rounds_per_partition) == 400 and max(rounds_per_partition) < 100


def test_validation_parallelism_scales_with_archive_size(spark, tmp_path, monkeypatch):
    def broken_rules_spy(df):
        rows_per_partition.extend(
            n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
        )
        plans.append(get_physical_plan(broken_rules(df)))
        return broken_rules(df)

    path = write_table(
        tmp_path / "in.parquet",
        "rounds",
        [row for n in range(400) for row in make_round_rows(n)],
    )
    pq.write_table(pq.read_table(path), path, row_group_size=100)
    rows_per_partition, plans = [], []
    monkeypatch.setattr(archive, "broken_rules", broken_rules_spy)
    with settings(spark, {TASK_ARCHIVE_BYTES.key: "5000", TASK_ROWS.key: "20"}):
        assert archive.validate_rounds(spark, path, str(tmp_path)).count() == 0
    assert sum(rows_per_partition) == 1600 and max(rows_per_partition) <= 400
    assert re.search(r"hashpartitioning\(game_id\S+ round\S+ 20\)", plans[0])


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_edge_case_rows_are_accepted_or_quarantined(
    spark, validate, tmp_path, threshold
):
    valid_rows = make_round_rows(1, wish=None) + make_round_rows(1, round=1, wish="A")
    invalid_cases = [
        (make_round_rows(2) * 50, ["repeated_row"]),
        (make_round_rows(3) + [make_seat_row(3, wish="")], ["odd_wish", "shared_name"]),
        (
            [make_seat_row(4, player="", gr_cards=[])],
            ["card_count", "empty_name", "missing_seat"],
        ),
        (make_round_rows(5, extra_cards=["??", None]), ["card_count", "unknown_card"]),
    ]
    with settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        validate(valid_rows + [row for rows, _ in invalid_cases for row in rows])
    expected = [{**row, "rules": None, "verdict": "accepted"} for row in valid_rows]
    expected += [
        {**row, "rules": rules, "verdict": "quarantined"}
        for rows, rules in invalid_cases
        for row in rows
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "rounds")), expected)


def test_session_config_is_restored(spark, validate):
    original_conf = spark.conf.getAll
    assert validate([]).count() == 0
    with pytest.raises(RuntimeError), overridden(
        spark, {MAX_WRITERS_KEY: 3, TASK_ROWS.key: 1}
    ):
        raise RuntimeError("job failed")
    assert spark.conf.getAll == original_conf
