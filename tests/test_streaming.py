"""Tests that streaming matches batch results regardless of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import plain_logs
from tests.support.made_up import (
    make_game_row,
    make_log_row,
    make_round_rows,
    make_round_text,
)
from tests.support.plain_elo import ReferenceElo
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    write_table,
)
from tricktally import schemas
from tricktally.reference_sql import read_reference_sql
from tricktally.sources.stored import StoredTable
from tricktally.sources.tables import table_path
from tricktally.streaming import games, logs, queries, rounds
from tricktally.streaming.feeds import Pace

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture
def run_roughly(spark, odd_dir, tmp_path, monkeypatch):
    """Run a job on three files per table: process the first, fail during the second micro-batch, then restart."""

    def run(job, *tables: str, get_chunk=lambda rows, n: rows[n::3], **options):
        def write_inputs(n: int) -> None:
            for table in tables:
                path = write_table(
                    tmp_path / table / f"{n}.parquet",
                    table,
                    get_chunk(read_rows(odd_dir, table), n),
                )
                os.utime(path, (n + 1, n + 1))

        def run_stream():
            source_paths = (str(tmp_path / table) for table in tables)
            return job(
                spark,
                *source_paths,
                output=str(tmp_path / "out"),
                pace=ONE_FILE_PER_BATCH,
                **options,
            )

        def write_then_fail(
            table, step, *args, original_write=StoredTable.write, **kwargs
        ):
            is_new = step not in table.steps()
            original_write(table, step, *args, **kwargs)
            if is_new:
                raise RuntimeError("died after a write")

        write_inputs(0)
        run_stream()
        write_inputs(1)
        write_inputs(2)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="died after a write"
        ):
            patch.setattr(StoredTable, "write", write_then_fail)
            run_stream()
        return run_stream()

    return run


def quarantined(spark, output_dir: Path):
    return (
        StoredTable(spark, str(output_dir / "quarantine"), schemas.QUARANTINE)
        .read()
        .drop("text")
    )


def get_turns_from_latest_files(log_rows: list[dict]) -> list[dict]:
    rows, _ = plain_logs.ingest(log_rows, plain_logs.turn_rows)
    mtime_by_path = {log["file_path"]: log["modified_at"] for log in log_rows}
    sorted_rows = sorted(
        rows, key=lambda row: (mtime_by_path[row["file_path"]], row["file_path"])
    )
    latest_path_by_game = {row["game_id"]: row["file_path"] for row in sorted_rows}
    return [
        row for row in rows if row["file_path"] == latest_path_by_game[row["game_id"]]
    ]


def test_call_rates(run_roughly, odd_dir):
    result = run_roughly(
        rounds.keep_call_rates, "rounds", ratings=table_path(odd_dir, "ratings")
    )
    assert_matches_sql(result, read_reference_sql(queries.stream_call_rates), odd_dir)


def test_latest_games_and_quarantine(spark, run_roughly, odd_dir, tmp_path):
    assert_matches_sql(
        run_roughly(games.keep_latest_games, "games"),
        read_reference_sql(queries.stream_latest_games),
        odd_dir,
    )
    rejected = [
        game
        for game in read_rows(odd_dir, "games")
        if not (game["winners"] and game["losers"])
    ]
    assert_same_rows(
        StoredTable(spark, str(tmp_path / "out" / "quarantine"), schemas.GAMES).read(),
        rejected,
    )


def test_rounds_and_quarantine(spark, odd_dir, tmp_path):
    def ingest_chunk(n: int):
        write_table(tmp_path / "in" / f"{n}.parquet", "game_logs", log_rows[n::3])
        return logs.keep_rounds(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), pace=ONE_FILE_PER_BATCH
        )

    log_rows = read_rows(odd_dir, "game_logs")
    ingest_chunk(0)
    ingest_chunk(1)
    # Simulate a crash between writing and committing the second micro-batch that leaves a partial file behind.
    for commit_file in (tmp_path / "out" / "progress" / "commits").glob("*1*"):
        commit_file.unlink()
    (tmp_path / "out" / "rounds" / "verdict=accepted" / "part-cut.parquet").write_text(
        "half written"
    )
    result = ingest_chunk(2)
    expected_rows, expected_quarantine = plain_logs.ingest(log_rows)
    assert_same_rows(result.rows.drop("split_no"), expected_rows)
    assert_same_rows(
        result.quarantine.select("file_path", "round", "reason"), expected_quarantine
    )


def test_turns_and_quarantine(spark, run_roughly, odd_dir, tmp_path):
    log_rows = read_rows(odd_dir, "game_logs")
    assert_same_rows(
        run_roughly(logs.keep_turns, "game_logs"), get_turns_from_latest_files(log_rows)
    )
    assert_same_rows(
        quarantined(spark, tmp_path / "out"),
        plain_logs.ingest(log_rows, plain_logs.turn_rows)[1],
    )


def test_ratings(run_roughly, odd_dir):
    result = run_roughly(
        games.keep_ratings,
        "games",
        get_chunk=lambda rows, n: [row for row in rows if min(row["split_no"], 2) == n],
        saved=table_path(odd_dir, "ratings"),
    )
    assert_same_rows(
        result,
        ReferenceElo(
            read_rows(odd_dir, "games"), read_rows(odd_dir, "ratings")
        ).ratings(),
    )


def test_streaming_full_tables_matches_reference(spark, input_dir):
    log_rows = read_rows(input_dir, "game_logs")
    assert_same_rows(
        queries.stream_ingest_rounds(spark, input_dir), plain_logs.ingest(log_rows)[0]
    )
    assert_same_rows(
        queries.stream_ingest_turns(spark, input_dir),
        get_turns_from_latest_files(log_rows),
    )
    reference = ReferenceElo(
        read_rows(input_dir, "games"), read_rows(input_dir, "ratings")
    )
    assert_same_rows(queries.stream_elo(spark, input_dir), reference.ratings())


@pytest.mark.parametrize("spacing", [1 << 30, 20_000])
def test_batch_with_existing_and_new_game_prunes_other_partitions(
    spark, tmp_path, monkeypatch, spacing
):
    def scan_spy(*args, original_scan=StoredTable._scan):
        scans.append(original_scan(*args))
        return scans[-1]

    history = [
        row
        for partition_id in range(6)
        for row in make_round_rows(partition_id * spacing)
    ]
    write_table(tmp_path / "in" / "a.parquet", "rounds", history)
    rounds.keep_outcomes(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    write_table(
        tmp_path / "in" / "b.parquet",
        "rounds",
        make_round_rows(0, 1, (0, 200)) + make_round_rows(5 * spacing + 1),
    )
    scans = []
    monkeypatch.setattr(StoredTable, "_scan", scan_spy)
    outcomes = rounds.keep_outcomes(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    scanned_partitions = {
        "/".join(Path(file).parts[-3:-1])
        for scan in scans[:-2]
        for file in scan.inputFiles()
    }
    # The new game is above the history's last range boundary. The batch's own step has one partition per game.
    assert scanned_partitions == {
        "step-000000-level-0/part=0",
        "step-000001-level-0/part=0",
        "step-000001-level-0/part=1",
    }
    assert [row.winners[0] for row in outcomes.orderBy("game_id").collect()] == [
        "bob"
    ] + ["ann"] * 6


def test_new_game_rewrites_only_the_sessions_it_merges(spark, tmp_path):
    def ingest_games(name: str, *minute_offsets: int):
        rows = [
            make_game_row(
                offset,
                ["ann"],
                None,
                played_at=week_boundary + timedelta(minutes=offset),
            )
            for offset in minute_offsets
        ]
        write_table(tmp_path / "in" / name, "games", rows)
        return games.keep_sessions(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    week_boundary = datetime(2023, 1, 5)
    assert ingest_games("a.parquet", -90_000, -500, -50, 70).count() == 4
    assert [
        row.n_games
        for row in ingest_games("b.parquet", 10).orderBy("started_at").collect()
    ] == [1, 1, 3]
    rewritten_sessions = StoredTable.find(
        spark, str(tmp_path / "out" / "sessions")
    ).written(1)
    assert [row.n_games for row in rewritten_sessions.collect()] == [3, 3]


def test_out_of_order_split_fails_rating_stream(spark, tmp_path):
    write_table(
        tmp_path / "in" / "a.parquet",
        "games",
        [make_game_row(1, ["ann"], ["bob"], split_no=2)],
    )
    games.keep_ratings(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    write_table(
        tmp_path / "in" / "b.parquet",
        "games",
        [make_game_row(2, ["ann"], ["bob"], split_no=1)],
    )
    with pytest.raises(StreamingQueryException, match="split 1 arrived after split 2"):
        games.keep_ratings(spark, str(tmp_path / "in"), str(tmp_path / "out"))


def test_raw_file_is_ingested_regardless_of_age(spark, tmp_path):
    # Write a synthetic log twice, the second time with a different name and a 1970 modification time.
    text = make_round_text("B2 / G2 / R2 / S2", "0 B2 *, 2 R2 *")
    split_dir = tmp_path / "in" / "split_1"
    split_dir.mkdir(parents=True)
    for name, times in (("1.txt", None), ("2.txt", (1, 1))):
        (split_dir / name).write_text(text)
        os.utime(split_dir / name, times)
        result = logs.keep_rounds(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), raw_files=True
        )
    assert sorted(row.game_id for row in result.rows.collect()) == [1] * 4 + [2] * 4


def test_chained_stream_excludes_quarantined_rows(spark, tmp_path):
    # One valid synthetic log and one truncated copy.
    text = make_round_text("B2 / G2 / R2 / S2", "0 B2 *, 2 R2 *")
    write_table(
        tmp_path / "in" / "a.parquet",
        "game_logs",
        [make_log_row(text, "1.txt"), make_log_row(text[:99], "2.txt")],
    )
    logs.keep_rounds(spark, str(tmp_path / "in"), str(tmp_path / "first"))
    outcomes = rounds.keep_outcomes(
        spark, str(tmp_path / "first" / "rounds"), str(tmp_path / "second")
    )
    assert outcomes.collect() == [(1, ["ann", "cat"], ["bob", "dan"], 0)]
