"""Tests for data source readers and writers. All corrupt files are synthetic."""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timezone
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.support.made_up import make_game_row, make_round_rows
from tests.support.stores import counting_jobs
from tests.support.tables import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_dicts,
    settings,
    write_table,
)
from tricktally import schemas
from tricktally.schemas import INT, TEXT, SchemaError, build_schema
from tricktally.settings import PART_ROWS, TASK_ROWS
from tricktally.sources import files, inspection, scratch
from tricktally.sources.csv_files import read_csv, write_csv
from tricktally.sources.deliveries import read_deliveries, write_deliveries
from tricktally.sources.legacy import ROUND_COLUMN_RENAMES, read_rounds
from tricktally.sources.literals import create_local_dataframe
from tricktally.sources.logs import read_logs
from tricktally.sources.stored import RangePartitioning, StoredTable
from tricktally.sources.tables import read_validated, read_optional

NOTES_SCHEMA = build_schema({"id": INT, "note": TEXT}, optional=["note"])
EDGE_CASE_TEXT = (
    st.none()
    | st.text("\"',\\\n\r\t #N\0﻿é\U0001f0cf", max_size=5)
    | st.text(max_size=5)
)


def test_read_logs_recurses_and_includes_empty_files(spark, tmp_path):
    contents = {
        "split_3/1 +%.txt": b"a\r\nb\n",
        "split_3/2.txt": b"",
        "split_12/deep/3.txt": b"\xff\0",
        "4.txt": b"x",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
        os.utime(
            tmp_path / name, (0, datetime(2023, 5, 6, tzinfo=timezone.utc).timestamp())
        )
    actual = {
        row.file_path.partition(f"{tmp_path}/")[2]: tuple(row)[1:]
        for row in read_logs(spark, str(tmp_path)).collect()
    }
    assert actual == {
        "split_3/1 +%.txt": (3, datetime(2023, 5, 6), "a\r\nb\n"),
        "split_3/2.txt": (3, datetime(2023, 5, 6), ""),
        "split_12/deep/3.txt": (12, datetime(2023, 5, 6), "�\0"),
        "4.txt": (0, datetime(2023, 5, 6), "x"),
    }
    assert read_logs(spark, str(tmp_path)).count() == 4


def test_read_logs_uses_multiple_tasks_and_skips_hidden_files(spark, tmp_path):
    for name in [
        *(f"split_{n % 3}/{n}.txt" for n in range(150)),
        "split_1/.7.txt.crc",
        "split_1/_parts/8.txt",
    ]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)
    rows = (
        read_logs(spark, f"{tmp_path}/split_[12]")
        .selectExpr("log_text", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row.log_text for row in rows) == sorted(
        f"split_{n % 3}/{n}.txt" for n in range(150) if n % 3
    )
    assert len({row.task for row in rows}) > 1
    assert (
        read_logs(spark, str(tmp_path / "split_0" / "3.txt")).first().file_path
        == f"file:{tmp_path}/split_0/3.txt"
    )
    with pytest.raises(FileNotFoundError):
        read_logs(spark, str(tmp_path / "absent"))


@hypothesis_settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    rows=st.lists(
        st.tuples(st.integers(0, 9), EDGE_CASE_TEXT, EDGE_CASE_TEXT),
        min_size=150,
        max_size=150,
    )
)
def test_csv_round_trips_arbitrary_text(spark, tmp_path_factory, rows):
    schema = build_schema({"id": INT, "first": TEXT, "last": TEXT})
    df = create_local_dataframe(spark, rows, schema)
    path = str(tmp_path_factory.mktemp("csv") / "out")
    write_csv(df, path)
    assert_same_rows(read_csv(spark, path, schema), collect_dicts(df))


def test_read_rounds_renames_legacy_columns_and_widens_ids(spark, tmp_path):
    legacy = (
        make_df(spark, "rounds", make_round_rows())
        .selectExpr("int(game_id)", "* EXCEPT (game_id)")
        .toDF(*ROUND_COLUMN_RENAMES)
    )
    legacy.write.parquet(str(tmp_path / "old"))
    rounds = read_rounds(spark, str(tmp_path / "old"))
    schemas.check_columns(rounds, schemas.ROUNDS)
    assert_same_rows(rounds, make_round_rows())


def test_schema_validation_ignores_case_and_rejects_type_mismatches(spark, tmp_path):
    pq.write_table(
        pa.table({"Player_ID": ["ann"], "ELO": [1600.0]}), tmp_path / "good.parquet"
    )
    pq.write_table(pa.table({"elo": ["high"]}), tmp_path / "bad.parquet")
    assert collect_dicts(
        read_validated(spark, str(tmp_path / "good.parquet"), schemas.RATINGS)
    ) == [{"player_id": "ann", "elo": 1600}]
    with pytest.raises(
        SchemaError, match="player_id is missing; column elo is string, not double"
    ):
        read_optional(spark, str(tmp_path / "bad.parquet"), schemas.RATINGS)
    assert read_optional(spark, str(tmp_path / "absent"), schemas.RATINGS).isEmpty()


def test_corrupt_delivery_is_skipped_entirely(spark, tmp_path):
    games = [
        make_game_row(split_no, ["ann"], None, split_no=split_no)
        for split_no in (1, 2, 3, 4)
    ]
    games_dir = tmp_path / "games"
    write_deliveries(make_df(spark, "games", games[:3]), str(games_dir))
    write_table(games_dir / "late" / "part.parquet", "games", games[3:])
    (games_dir / "split_no=2" / "part-cut.parquet").write_bytes(b"PAR1 cut off")
    (games_dir / "notes.txt").write_text("no data")
    write_table(
        games_dir / "other.parquet", "games", [make_game_row(None, ["ann"], ["bob"])]
    )
    with settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        deliveries = read_deliveries(spark, str(games_dir))
    assert_same_rows(deliveries.games, [games[0], *games[2:]])
    assert sorted(deliveries.skipped) == [
        str(games_dir / name) for name in ("notes.txt", "other.parquet", "split_no=2")
    ]


def test_corrupt_part_file_invalidates_entire_dataset(spark, tmp_path):
    games = [make_game_row(game_id, ["ann"], ["bob"]) for game_id in range(8)]
    make_df(spark, "games", games).repartition(4).write.parquet(str(tmp_path / "games"))
    assert_same_rows(read_deliveries(spark, str(tmp_path / "games")).games, games)
    max((tmp_path / "games").glob("part-*")).write_bytes(b"PAR1 cut off")
    with pytest.raises(SchemaError, match="no readable game results"):
        read_deliveries(spark, str(tmp_path / "games")).usable_games()


@pytest.fixture(params=["whole", "in_parts"])
def any_file_size(request, spark):
    """Run with the default input partition size, then with one that splits every Parquet file across tasks."""
    with settings(
        spark,
        (
            {"spark.sql.files.maxPartitionBytes": "600"}
            if request.param == "in_parts"
            else {}
        ),
    ):
        yield


def test_reports_validation_result_per_file(spark, tmp_path, store, any_file_size):
    def write_games(name: str, rows: list[dict]):
        write_table(tmp_path / "games" / name, "games", rows)
        return tmp_path / "games" / name

    games = [
        make_game_row(game_id, [f"player{game_id}"], ["bob"]) for game_id in range(500)
    ]
    valid_bytes = write_games("a/sound.parquet", games).read_bytes()
    write_games("a/no_rows.parquet", [])
    write_games("b/page.parquet", games).write_bytes(
        valid_bytes[:4] + bytes(200) + valid_bytes[204:]
    )
    write_games("b/footer.parquet", games).write_bytes(valid_bytes[:-20])
    write_games("c/zero.parquet", games).write_bytes(b"")
    write_games("c/rest.parquet", games)
    write_games("d/null.parquet", [make_game_row(1, ["ann"], ["bob"], draw=None)])
    (tmp_path / "games" / "e").mkdir()
    deliveries = read_deliveries(spark, f"{store}/games")
    assert {
        row.file_path.rpartition("/")[2]: (row.n_rows, row.fault)
        for row in deliveries.verdicts.collect()
    } == {
        "sound.parquet": (500, None),
        "no_rows.parquet": (0, None),
        "page.parquet": (500, inspection.CORRUPT_PAGE),
        "footer.parquet": (None, inspection.BAD_FOOTER),
        "zero.parquet": (None, inspection.NO_CONTENT),
        "rest.parquet": (500, None),
        "null.parquet": (1, inspection.MISSING_REQUIRED_VALUES),
    }
    assert sorted(deliveries.skipped) == [f"{store}/games/{name}" for name in "bcde"]
    assert_same_rows(deliveries.games, games)


def test_file_checksum_mismatch_invalidates_its_split(
    spark, tmp_path, store, any_file_size
):
    games = [
        make_game_row(game_id, [f"player{game_id}"], ["bob"], split_no=game_id % 2)
        for game_id in range(400)
    ]
    write_deliveries(make_df(spark, "games", games), str(tmp_path / "games"))
    content = bytearray(
        (
            part_file := max((tmp_path / "games" / "split_no=1").glob("part-*"))
        ).read_bytes()
    )
    content[100] ^= 1
    part_file.write_bytes(content)
    assert_same_rows(read_deliveries(spark, f"{store}/games").games, games[::2])


def test_oversized_file_is_validated_by_row_group(spark, tmp_path, store):
    games = [
        make_game_row(game_id, [f"player{game_id}"], ["bob"])
        for game_id in range(3_000)
    ]
    table = pq.read_table(write_table(tmp_path / "all.parquet", "games", games))
    games_dir = tmp_path / "games"
    games_dir.mkdir()
    pq.write_table(table, games_dir / "sound [1].parquet", row_group_size=300)
    pq.write_table(pa.table({"note": table["game_id"]}), games_dir / "other.parquet")
    content = bytearray((games_dir / "sound [1].parquet").read_bytes())
    offset = (
        pq.read_metadata(games_dir / "sound [1].parquet")
        .row_group(6)
        .column(1)
        .dictionary_page_offset
    )
    content[offset : offset + 50] = bytes(50)
    (games_dir / "page.parquet").write_bytes(content)
    (games_dir / "length.parquet").write_bytes(content[:-8] + b"\xff\xff\xff\x7fPAR1")
    limits = dict.fromkeys(
        ["spark.sql.files.maxPartitionBytes", "spark.sql.sources.binaryFile.maxLength"],
        "9000",
    )
    with settings(spark, limits):
        results = inspection.inspect_files(
            spark, f"{store}/games", schemas.GAMES
        ).collect()
    assert {
        row.file_path.rpartition("/")[2]: (row.n_rows, row.fault) for row in results
    } == {
        "sound [1].parquet": (3_000, None),
        "other.parquet": (3_000, None),
        "page.parquet": (3_000, inspection.CORRUPT_PAGE),
        "length.parquet": (None, inspection.BAD_FOOTER),
    }


def test_job_and_scan_counts_do_not_grow_with_datasets_or_corrupt_files(
    spark, tmp_path
):
    def count_jobs_and_scans(n_datasets: int) -> tuple[int, int]:
        games_dir = tmp_path / str(n_datasets)
        valid_ids = [game_id for game_id in range(n_datasets) if game_id % 3]
        for game_id in range(n_datasets):
            (games_dir / f"games_{game_id:03d}").mkdir(parents=True)
            id_column = "game-id" if game_id % 2 else "game_id"
            outcome = {
                id_column: [game_id],
                "winners": [["ann"]],
                "losers": [["bob"]],
                "draw": pa.array([0], "int32"),
            }
            pq.write_table(
                pa.table(outcome), games_dir / f"games_{game_id:03d}" / "part-0.parquet"
            )
            if game_id not in valid_ids:
                (games_dir / f"games_{game_id:03d}" / "part-1.parquet").write_text(
                    "cut off"
                )
        with counting_jobs(spark) as get_job_count:
            games = read_deliveries(spark, str(games_dir)).games
            assert sorted(games.select("game_id", "split_no").collect()) == [
                (n, n + 1) for n in valid_ids
            ]
            return get_job_count(), get_physical_plan(games).count(") Scan parquet")

    # With more than 32 paths, Spark runs a separate job to list them.
    assert count_jobs_and_scans(3) == count_jobs_and_scans(30) and count_jobs_and_scans(
        120
    ) == count_jobs_and_scans(240)


def test_rejects_datasets_with_wrong_schema_or_unknown_order(spark, tmp_path):
    write_table(
        tmp_path / "wrong" / "a.parquet", "ratings", [{"player_id": "ann", "elo": 1.0}]
    )
    with pytest.raises(SchemaError, match="a.parquet: column game_id is missing"):
        read_deliveries(spark, str(tmp_path / "wrong"))
    games = make_df(spark, "games", [make_game_row(1, ["ann"], ["bob"])])
    write_deliveries(games, str(tmp_path / "mixed"))
    games.select(*schemas.OUTCOMES.names).write.parquet(
        str(tmp_path / "mixed" / "outcomes")
    )
    with pytest.raises(SchemaError, match="order is unknown"):
        read_deliveries(spark, str(tmp_path / "mixed"))


@pytest.mark.parametrize(
    ("folders_per_merge", "part"),
    [(2, None), (3, "id div 2"), (3, RangePartitioning("id")), (16, None)],
)
def test_stored_table_upserts_and_deletes_by_key(
    spark, tmp_path, folders_per_merge, part
):
    table = StoredTable(
        spark, str(tmp_path), NOTES_SCHEMA, ["id"], folders_per_merge, part
    )
    steps = [
        ([(1, "a"), (1, "b"), (2, "c")], []),
        ([(1, None), (3, "d")], [2]),
        ([], [3, 9]),
        ([(2, "e")], [2]),
        ([(3, "f")], []),
    ]
    snapshots = [[]]
    for step, (rows, deleted_keys) in enumerate(steps):
        table.write(
            step,
            create_local_dataframe(spark, rows, NOTES_SCHEMA),
            create_local_dataframe(
                spark, [(key, "") for key in deleted_keys], NOTES_SCHEMA
            ),
        )
        changed_keys = {key for key, _ in rows} | set(deleted_keys)
        snapshots.append(
            [row for row in snapshots[-1] if row["id"] not in changed_keys]
            + collect_dicts(create_local_dataframe(spark, rows, NOTES_SCHEMA))
        )
    for step, snapshot in enumerate(snapshots):
        assert_same_rows(table.read(before=step), snapshot)
    assert [table.written(step).count() for step in table.steps()] == [
        len(rows) for rows, _ in steps
    ]


@pytest.mark.parametrize("key", [[], ["id"]])
def test_compaction_preserves_rows_and_makes_old_directories_obsolete(
    spark, tmp_path, key
):
    rng = Random(6)
    table = StoredTable(spark, str(tmp_path), NOTES_SCHEMA, key, folders_per_merge=2)
    snapshot = []
    for step in range(12):
        rows = [(rng.randrange(6), str(step)) for _ in range(2)]
        deletes = [(rng.randrange(6), "")]
        table.write(
            step,
            create_local_dataframe(spark, rows, NOTES_SCHEMA),
            create_local_dataframe(spark, deletes, NOTES_SCHEMA) if key else None,
        )
        changed_keys = {row_id for row_id, _ in rows + deletes} if key else set()
        previous_snapshot, snapshot = (
            snapshot,
            [row for row in snapshot if row[0] not in changed_keys] + rows,
        )
    for directory in table.obsolete():
        shutil.rmtree(directory)
    assert table.steps() == [7, 9, 10, 11]
    assert sorted(StoredTable.find(spark, str(tmp_path)).read().collect()) == sorted(
        snapshot
    )
    assert sorted(table.read(before=11).collect()) == sorted(previous_snapshot)
    assert sorted(table.written(11).collect()) == sorted(rows)


@pytest.mark.parametrize(
    "ids", ["id + 1", "shiftleft(id, 30)", "if(id < 99990, id, shiftleft(id, 40))"]
)
def test_range_partitions_are_balanced_and_pruned_for_any_id_distribution(
    spark, tmp_path, ids
):
    def open_table() -> StoredTable:
        return StoredTable(
            spark,
            str(tmp_path),
            build_schema({"id": schemas.LONG}),
            ["id"],
            part=RangePartitioning("id"),
        )

    with settings(spark, {PART_ROWS.key: "2500"}):
        open_table().write(0, spark.range(100_000).selectExpr(f"{ids} AS id"))
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("*/part=*/*.parquet")
    ]
    assert len(row_counts) == 40 and max(row_counts) <= 3_000

    existing_keys = (
        spark.range(100_000).filter("id IN (0, 1, 61000)").selectExpr(f"{ids} AS id")
    )
    actual = open_table().rows_of(
        existing_keys.union(spark.range(1).selectExpr("shiftleft(1L, 62)"))
    )
    assert_same_rows(actual, collect_dicts(existing_keys))
    assert {Path(file).parent.name for file in actual.inputFiles()} == {
        "part=0",
        "part=24",
    }


def test_stored_table_ignores_uncommitted_and_duplicate_steps(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), NOTES_SCHEMA, ["id"])
    with settings(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}):
        table.write(0, create_local_dataframe(spark, [(1, "first")], NOTES_SCHEMA))
    (tmp_path / "step-000002-level-0").mkdir()
    (tmp_path / "step-000002-level-0" / "part-0.parquet").write_text("half written")
    table.write(0, create_local_dataframe(spark, [(1, "again")], NOTES_SCHEMA))
    assert collect_dicts(table.read()) == [{"id": 1, "note": "first"}]
    table.write(2, create_local_dataframe(spark, [(1, "second")], NOTES_SCHEMA))
    assert (table.steps(), collect_dicts(table.read())) == (
        [0, 2],
        [{"id": 1, "note": "second"}],
    )
    with pytest.raises(ValueError, match="too late"):
        table.write(1, create_local_dataframe(spark, [], NOTES_SCHEMA))


def test_scratch_dir_comes_from_config_and_is_required_on_cluster():
    def make_fake_session(master: str, checkpoint_dir: str | None):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={scratch.CHECKPOINT_SETTING: checkpoint_dir}, sparkContext=context
        )

    assert scratch.new_scratch_path(
        make_fake_session("yarn", "hdfs:///shared"), "job"
    ).startswith("hdfs:///shared/job-")
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_dir(make_fake_session("yarn", None))


def test_spill_files_are_deleted_on_context_exit(spark):
    def count_spill_dirs() -> int:
        return sum(
            name.startswith("trial")
            for name in files.list_children(spark, scratch.get_scratch_dir(spark))
        )

    with scratch.spill_files(spark, "trial") as spill:
        assert (spill(spark.range(5)).count(), count_spill_dirs()) == (5, 1)
    assert count_spill_dirs() == 0


def test_large_ranges_and_skewed_keys_are_written_by_multiple_tasks(spark, tmp_path):
    table = StoredTable(
        spark,
        str(tmp_path),
        build_schema({"id": schemas.LONG}),
        ["id"],
        part=RangePartitioning("id"),
    )
    with settings(spark, {TASK_ROWS.key: "1000"}):
        table.write(0, spark.range(40_000).selectExpr("greatest(id, 9999) AS id"))
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("*/part=*/*.parquet")
    ]
    assert sum(row_counts) == 40_000 and max(row_counts) <= 1_600
    assert table.rows_of(spark.range(9_999, 10_001)).count() == 10_001
