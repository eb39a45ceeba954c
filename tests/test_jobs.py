"""Tests for batch job outputs and rerun behavior. All input is synthetic."""

from __future__ import annotations

import re
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.support import plain_logs
from tests.support.made_up import make_game_row, make_round_rows, make_round_text
from tests.support.plain_elo import ReferenceElo
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    get_physical_plan,
    read_rows,
    collect_dicts,
    settings,
    write_table,
    write_tables,
)
from tricktally import cli
from tricktally.games.outcomes import game_outcomes
from tricktally.plans import archive, games, ingest, ratings, reports
from tricktally.reference_sql import read_reference_sql
from tricktally.reports.queries import full_report, logs_to_report
from tricktally.schemas import SchemaError
from tricktally.settings import TASK_LOG_BYTES
from tricktally.sources.deliveries import read_deliveries, write_deliveries
from tricktally.sources.legacy import ROUND_COLUMN_RENAMES, read_rounds
from tricktally.sources.stored import StoredTable
from tricktally.sources.tables import load, save, table_path

VALID_ROUND = make_round_text("B2 / G2 / R2 / S2", "0 B2 *, 2 R2 *")
MALFORMED_ROUND = VALID_ROUND.replace("Schupfen", "")


class SimulatedJobFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def write_logs(log_dir, text_by_path: dict[str, str]) -> str:
    for path, text in text_by_path.items():
        (log_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (log_dir / path).write_text(text)
    return str(log_dir)


def get_parquet_mtimes(directory) -> dict:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


@pytest.mark.parametrize("job", [ingest.ingest_rounds, ingest.ingest_turns])
def test_reingesting_split_overwrites_only_that_split(spark, tmp_path, job):
    def collect_state(result):
        quarantined = {
            (row.split_no, row.reason) for row in result.quarantine.collect()
        }
        return {
            (row.split_no, row.game_id) for row in result.rows.collect()
        }, quarantined

    initial_logs = {
        "split_1/1.txt": VALID_ROUND,
        "split_1/2.txt": "",
        "split_2/3.txt": VALID_ROUND + MALFORMED_ROUND,
        "split_3/4.txt": VALID_ROUND,
    }
    result = job(
        spark, write_logs(tmp_path / "first", initial_logs), str(tmp_path / "out")
    )
    assert collect_state(result) == (
        {(1, 1), (2, 3), (3, 4)},
        {(1, "incomplete_file"), (2, "bad_head")},
    )
    updated_logs = {"split_2/5.txt": VALID_ROUND, "split_3/4.txt": MALFORMED_ROUND}
    result = job(
        spark, write_logs(tmp_path / "again", updated_logs), str(tmp_path / "out")
    )
    assert collect_state(result) == (
        {(1, 1), (2, 5)},
        {(1, "incomplete_file"), (3, "bad_head")},
    )


def test_packed_logs_are_ingested_like_raw_files_and_feed_downstream_job(
    spark, tmp_path
):
    packed_path = str(tmp_path / "packed")
    tables_dir = tmp_path / "tables"
    ingest.pack_logs(
        spark,
        write_logs(
            tmp_path / "first",
            {"split_1/1.txt": VALID_ROUND, "split_2/2.txt": VALID_ROUND},
        ),
        packed_path,
    )
    ingest.pack_logs(
        spark,
        write_logs(
            tmp_path / "again", {"split_2/3.txt": VALID_ROUND, "split_2/4.txt": ""}
        ),
        packed_path,
    )
    result = ingest.ingest_rounds(spark, packed_path, str(tables_dir))
    assert [(row.game_id, row.reason) for row in result.quarantine.collect()] == [
        (4, "incomplete_file")
    ]
    outcomes_df = games.write_outcomes(
        spark, str(tables_dir), str(tmp_path / "outcomes")
    )
    assert sorted(map(tuple, outcomes_df.collect())) == [
        (n, ["ann", "cat"], ["bob", "dan"], 0) for n in (1, 3)
    ]


def test_ingest_bundles_from_directory(spark, tmp_path):
    log_dir = write_logs(
        tmp_path / "in",
        {
            "old.txt": "--END GAME--\n".join(
                ["", MALFORMED_ROUND + VALID_ROUND, VALID_ROUND]
            )
        },
    )
    result = ingest.ingest_bundles(spark, log_dir, str(tmp_path / "out"))
    assert {(row.game_id, row["round"]) for row in result.rows.collect()} == {
        ("old.txt_1", 1),
        ("old.txt_2", 0),
    }
    assert [
        (row.game_id, row["round"], row.reason) for row in result.quarantine.collect()
    ] == [("old.txt_1", 0, "bad_head")]


def test_validation_classifies_every_row_with_one_join_and_one_write(
    spark, tmp_path, monkeypatch
):
    def spy_save(df, *args, **kwargs):
        plans.append(get_physical_plan(df))
        return save(df, *args, **kwargs)

    valid_rows = make_round_rows(1)
    invalid_rows = make_round_rows(2, wish="none")[:3] * 2
    plans = []
    monkeypatch.setattr(archive, "save", spy_save)
    archive.validate_rounds(
        spark,
        write_table(tmp_path / "in.parquet", "rounds", valid_rows + invalid_rows),
        str(tmp_path),
    )
    assert_same_rows(read_rounds(spark, str(tmp_path / "rounds")), valid_rows)
    quarantined = [
        {**row, "rules": ["missing_seat", "odd_wish", "repeated_row"]}
        for row in invalid_rows
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rounds" / "verdict=quarantined")),
        quarantined,
    )
    assert [(plan.count("in.parquet"), plan.count("Join type")) for plan in plans] == [
        (1, 0),
        (1, 1),
    ]


def test_migrate_rounds_unifies_both_legacy_schemas(spark, tmp_path):
    rounds_df = make_df(
        spark, "rounds", make_round_rows(7, wish="A") + make_round_rows(7)[:1]
    )
    rounds_df.toDF(*ROUND_COLUMN_RENAMES).write.parquet(str(tmp_path / "numbers"))
    rounds_df.selectExpr("'dump_8'", "* EXCEPT (game_id)").toDF(
        *ROUND_COLUMN_RENAMES
    ).write.parquet(str(tmp_path / "texts"))
    unified_df = archive.migrate_rounds(
        spark,
        [str(tmp_path / "numbers"), str(tmp_path / "texts")],
        str(tmp_path / "new"),
    )
    assert_same_rows(
        unified_df,
        [
            {**row, "game_id": game_id}
            for row in collect_dicts(rounds_df)
            for game_id in ("7", "dump_8")
        ],
    )


def test_splits_are_combined_and_summarized(spark, tmp_path):
    game_rows = [make_game_row(5, ["ann"], ["bob"])] * 2 + [
        make_game_row(n, ["ann"], [], split_no=2) for n in (5, 9)
    ]
    write_deliveries(make_df(spark, "games", game_rows), str(tmp_path / "in"))
    (tmp_path / "in" / "notes").write_text("no data")
    summary_df = games.combine_splits(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert sorted(summary_df.collect()) == [
        (1, 2, 1, 5, 5, 0, 0),
        (2, 2, 2, 5, 9, 1, 2),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / "out" / "games")), game_rows)
    assert (
        spark.read.parquet(str(tmp_path / "out" / "skipped"))
        .first()
        .path.endswith("notes")
    )


def test_nulls_and_missing_columns_are_rejected_before_writing(spark, tmp_path):
    null_input_path = write_table(
        tmp_path / "null.parquet", "rounds", make_round_rows(deal_left=None)
    )
    make_df(spark, "rounds", make_round_rows()).toDF(*ROUND_COLUMN_RENAMES).drop(
        "out"
    ).write.parquet(str(tmp_path / "short"))
    output_path = str(tmp_path / "out")
    with pytest.raises(SchemaError, match="deal_left holds a null"):
        archive.validate_rounds(spark, null_input_path, output_path)
    with pytest.raises(SchemaError, match="deal_left holds a null"):
        archive.migrate_rounds(spark, [null_input_path], output_path)
    with pytest.raises(SchemaError, match="out_pos is missing"):
        archive.migrate_rounds(spark, [str(tmp_path / "short")], output_path)
    assert not (tmp_path / "out").exists()


def test_migrate_turns_renames_legacy_columns(spark, odd_dir, tmp_path):
    turns_df = load(spark, odd_dir, "turns").withColumnRenamed("seat", "player_id")
    turns_df.toDF(*(name.replace("_", "-") for name in turns_df.columns)).write.parquet(
        str(tmp_path / "old")
    )
    migrated_df = archive.migrate_turns(
        spark, [str(tmp_path / "old")], str(tmp_path / "new")
    )
    assert_same_rows(migrated_df, read_rows(odd_dir, "turns"))


def test_migrate_games_numbers_splits_in_input_order(spark, tmp_path):
    legacy_schema = (
        "`game-id` int, winners array<string>, losers array<string>, draw int"
    )
    spark.createDataFrame([(9, ["ann"], ["bob"], 0)], legacy_schema).write.parquet(
        str(tmp_path / "z")
    )
    spark.createDataFrame([(5, ["cat"], None, 1)], legacy_schema).write.parquet(
        str(tmp_path / "a")
    )
    games.migrate_games(
        spark, [str(tmp_path / "z"), str(tmp_path / "a")], str(tmp_path / "new")
    )
    expected = [
        make_game_row(9, ["ann"], ["bob"], 0, 1, None),
        make_game_row(5, ["cat"], None, 1, 2, None),
    ]
    assert_same_rows(read_deliveries(spark, str(tmp_path / "new")).games, expected)


def test_merge_reruns_is_order_independent_and_idempotent(spark, tmp_path):
    original_path = write_table(
        tmp_path / "rounds.parquet",
        "rounds",
        make_round_rows(1, 0) + make_round_rows(1, 1) + make_round_rows(2),
    )
    newer_path = write_table(
        tmp_path / "newer.parquet",
        "rerun_rounds",
        make_round_rows(1, scores=(5, 95), run_no=2),
    )
    older_path = write_table(
        tmp_path / "older.parquet",
        "rerun_rounds",
        make_round_rows(1, run_no=1) + make_round_rows(3, run_no=1),
    )
    for rerun_path in (newer_path, older_path, newer_path):
        merged_df = archive.merge_reruns(
            spark, original_path, rerun_path, str(tmp_path / "out")
        )
    assert_same_rows(
        merged_df,
        make_round_rows(1, scores=(5, 95), run_no=2)
        + make_round_rows(2, run_no=0)
        + make_round_rows(3, run_no=1),
    )


def test_downstream_jobs_read_merged_archive(spark, tmp_path):
    original_path = write_table(
        tmp_path / "rounds.parquet", "rounds", make_round_rows(1) + make_round_rows(2)
    )
    rerun_path = write_table(
        tmp_path / "rerun.parquet",
        "rerun_rounds",
        make_round_rows(1, scores=(5, 95), run_no=1),
    )
    archive.merge_reruns(spark, original_path, rerun_path, str(tmp_path / "archive"))
    outcomes_df = games.write_outcomes(
        spark, str(tmp_path / "archive"), str(tmp_path / "outcomes")
    )
    assert {row.game_id: row.winners for row in outcomes_df.collect()} == {
        1: ["bob", "dan"],
        2: ["ann", "cat"],
    }


def test_refresh_outcomes_is_idempotent(spark, tmp_path):
    player_change_rows = make_round_rows(2, run_no=1) + make_round_rows(
        2, 1, players=("eve", "bob", "cat", "dan"), run_no=1
    )
    tables_dir = write_tables(
        tmp_path,
        rounds=make_round_rows(1) + make_round_rows(2) + make_round_rows(4),
        rerun_rounds=make_round_rows(1, scores=(50, 50), run_no=1)
        + player_change_rows
        + make_round_rows(3, run_no=1),
    )
    paths = (
        table_path(tables_dir, "rounds"),
        table_path(tables_dir, "rerun_rounds"),
        str(tmp_path / "out"),
    )
    for expected_changes in ({1: "update", 2: "delete", 3: "insert"}, {}):
        assert {
            row.game_id: row.change_type
            for row in games.refresh_outcomes(spark, *paths).collect()
        } == expected_changes
        stored_df = games.outcomes_table(spark, paths[2]).read()
        assert sorted((row.game_id, row.draw) for row in stored_df.collect()) == [
            (1, 1),
            (3, 0),
            (4, 0),
        ]


def test_publish_ratings_skips_unreadable_datasets_but_fails_on_missing_counts(
    spark, tmp_path, caplog
):
    write_table(
        tmp_path / "games" / "first" / "part.parquet",
        "games",
        [make_game_row(1, ["ann"], ["bob"])],
    )
    (tmp_path / "games" / "second").write_text("no data")
    counts_path = str(tmp_path / "counts")
    kwargs = {
        "games": str(tmp_path / "games"),
        "counts": counts_path,
        "saved": str(tmp_path / "absent"),
        "min_games": 1,
    }
    with pytest.raises(AnalysisException):
        ratings.publish_ratings(spark, output=str(tmp_path / "out"), **kwargs)
    games.write_games_played(spark, str(tmp_path / "games"), counts_path)
    published_df = ratings.publish_ratings(
        spark, output=str(tmp_path / "out"), **kwargs
    )
    assert sorted(map(tuple, published_df.collect())) == [
        ("ann", 1516, 1),
        ("bob", 1484, 1),
    ]
    assert "skipping" in caplog.text


def test_outcomes_output_feeds_count_and_rating_jobs_directly(spark, tmp_path):
    outcomes_path, counts_path, output_path = (
        str(tmp_path / name) for name in ("outcomes", "counts", "out")
    )
    games.write_outcomes(
        spark,
        write_table(tmp_path / "rounds.parquet", "rounds", make_round_rows(1)),
        outcomes_path,
    )
    games.write_games_played(spark, outcomes_path, counts_path)
    expected = [("ann", 1516, 1), ("bob", 1484, 1), ("cat", 1516, 1), ("dan", 1484, 1)]
    assert (
        sorted(
            ratings.publish_ratings(
                spark, outcomes_path, counts_path, output_path, min_games=1
            ).collect()
        )
        == expected
    )

    (tmp_path / "outcomes" / "part-cut.parquet").write_text("cut off")
    with pytest.raises(SchemaError, match="no readable game results"):
        ratings.publish_ratings(
            spark, outcomes_path, counts_path, output_path, min_games=1
        )
    assert sorted(spark.read.parquet(output_path).collect()) == expected


def test_outcome_datasets_of_both_schemas_are_applied_in_name_order(
    spark, tmp_path, caplog
):
    datasets = {
        "a": (
            "`game-id` int",
            [make_game_row(9, ["ann"], ["bob"]), make_game_row(8, ["ann"], None)],
        ),
        "b": ("game_id long", [make_game_row(5, ["cat"], ["ann"], split_no=2)]),
        "c": ("game_id long", [make_game_row(1, ["bob"], ["ann"], split_no=3)]),
    }
    for name, (id_column, rows) in datasets.items():
        schema = f"{id_column}, winners array<string>, losers array<string>, draw int"
        spark.createDataFrame(
            [list(row.values())[:4] for row in rows], schema
        ).write.parquet(f"{tmp_path}/in/{name}")
    (tmp_path / "in" / "b" / "part-cut.parquet").write_text("cut off")
    saved_ratings = [{"player_id": "cat", "elo": 1600.0}]
    counts = [{"player_id": name, "games_played": 10} for name in ("ann", "bob", "cat")]
    tables_dir = write_tables(tmp_path, ratings=saved_ratings, player_games=counts)
    published_df = ratings.rate_outcomes(
        spark,
        f"{tables_dir}/in",
        table_path(tables_dir, "player_games"),
        f"{tables_dir}/out",
        table_path(tables_dir, "ratings"),
    )
    reference = ReferenceElo(datasets["a"][1] + datasets["c"][1], saved_ratings)
    n_games = {"ann": 3, "bob": 2, "cat": 0}
    assert_same_rows(
        published_df,
        [
            {**row, "n_games": n_games[row["player_id"]]}
            for row in reference.published(counts)
        ],
    )
    assert f"skipping {tables_dir}/in/b" in caplog.text


def test_nothing_is_published_without_any_ratings(spark, empty_dir, tmp_path):
    input_paths = table_path(empty_dir, "games"), table_path(empty_dir, "player_games")
    assert ratings.publish_ratings(spark, *input_paths, str(tmp_path / "out")).isEmpty()
    assert not (tmp_path / "out").exists()


def test_resume_ratings_recovers_from_failure_without_reapplying_splits(
    spark, odd_dir, tmp_path, monkeypatch
):
    def resume(output_name: str, **kwargs):
        games_path = table_path(odd_dir, "games")
        ratings_path = table_path(odd_dir, "ratings")
        return ratings.resume_ratings(
            spark, games_path, str(tmp_path / output_name), ratings_path, **kwargs
        )

    def write_then_fail(table, step, *args, original_write=StoredTable.write):
        original_write(table, step, *args)
        if step == 2:
            raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(StoredTable, "write", write_then_fail)
        resume("stopped")
    expected = collect_dicts(resume("unbroken", splits_at_once=1))
    assert_same_rows(resume("stopped"), expected)
    assert_same_rows(resume("stopped"), expected)


def test_resume_ratings_fails_on_late_arriving_split(spark, tmp_path):
    def write_splits_and_resume(*splits: int):
        for split_no in splits:
            write_table(
                tmp_path / "in" / f"{split_no}.parquet",
                "games",
                [make_game_row(1, ["ann"], ["bob"], 0, split_no)],
            )
        return ratings.resume_ratings(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )

    assert write_splits_and_resume(1, 3).count() == 4
    with pytest.raises(ValueError, match="split 2 arrived after split 3"):
        write_splits_and_resume(2)


def test_rating_history_is_preserved_after_deleting_obsolete_directories(
    spark, tmp_path
):
    game_rows = [make_game_row(n, ["ann"], [f"new{n}"], split_no=n) for n in range(20)]
    paths = write_table(tmp_path / "games.parquet", "games", game_rows), str(
        tmp_path / "out"
    )
    history = collect_dicts(ratings.resume_ratings(spark, *paths))
    tables = (
        StoredTable.find(spark, path) for path in (paths[1], f"{paths[1]}/history")
    )
    obsolete_dirs = [directory for table in tables for directory in table.obsolete()]
    for directory in obsolete_dirs:
        shutil.rmtree(directory)
    assert (len(history), len(obsolete_dirs)) == (40, 30)
    assert_same_rows(ratings.resume_ratings(spark, *paths), history)


def test_resume_ratings_fails_on_unreadable_split(spark, tmp_path):
    write_table(
        tmp_path / "games" / "later.parquet",
        "games",
        [make_game_row(1, ["ann"], ["bob"], split_no=2)],
    )
    (tmp_path / "games" / "earlier.parquet").write_text("cut off")
    with pytest.raises(ValueError, match="earlier.parquet"):
        ratings.resume_ratings(spark, str(tmp_path / "games"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_logs_to_report_pipeline_matches_reference(spark, input_dir, tmp_path):
    logs = read_rows(input_dir, "game_logs")
    split_by_path = {log["file_path"]: log["split_no"] for log in logs}
    rounds, _ = plain_logs.ingest(logs)
    outcomes = [
        {**game, "split_no": split_no}
        for split_no in set(split_by_path.values())
        for game in collect_dicts(
            game_outcomes(
                make_df(
                    spark,
                    "rounds",
                    [
                        row
                        for row in rounds
                        if split_by_path[row["file_path"]] == split_no
                    ],
                )
            )
        )
    ]
    published = ReferenceElo(outcomes, read_rows(input_dir, "ratings")).published(
        read_rows(input_dir, "player_games")
    )
    reference_dir = write_tables(tmp_path, rounds=rounds, ratings=published)
    assert_matches_sql(
        logs_to_report(spark, input_dir), read_reference_sql(full_report), reference_dir
    )


def test_restarted_pipeline_reuses_only_completed_stages(
    spark, odd_dir, tmp_path, monkeypatch
):
    def run_pipeline(output_name: str):
        logs_path, counts_path, ratings_path = (
            table_path(odd_dir, table)
            for table in ("game_logs", "player_games", "ratings")
        )
        return reports.logs_to_report(
            spark, logs_path, counts_path, str(tmp_path / output_name), ratings_path
        )

    def fail_after_partial_write(*_):
        (tmp_path / "stopped" / "ratings").mkdir()
        (tmp_path / "stopped" / "ratings" / "part-0").write_text("half written")
        raise SimulatedJobFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        patch.setattr(reports, "continued_ratings", fail_after_partial_write)
        run_pipeline("stopped")
    completed_mtimes = get_parquet_mtimes(tmp_path / "stopped")
    assert {path.parent.name for path in completed_mtimes} == {
        "verdict=accepted",
        "verdict=quarantined",
        "games",
    }
    assert_same_rows(run_pipeline("stopped"), collect_dicts(run_pipeline("unbroken")))
    assert completed_mtimes.items() <= get_parquet_mtimes(tmp_path / "stopped").items()


def test_cli_commands(spark, odd_dir, tmp_path, capsys):
    rounds_path = table_path(odd_dir, "rounds")
    ratings_path = table_path(odd_dir, "ratings")
    cli.main(
        [
            "special-cards-report",
            "--rounds",
            rounds_path,
            "--ratings",
            ratings_path,
            "--whole-round",
        ]
    )
    assert "to_opponent" in capsys.readouterr().out
    cli.main(
        [
            "keep-outcomes",
            "--rounds",
            rounds_path,
            "--output",
            str(tmp_path / "kept"),
            "--files-per-batch",
            "1",
        ]
    )
    assert "winners" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "round_gaps",
            "--data",
            odd_dir,
            "--save",
            str(tmp_path / "gaps"),
            "--show",
            "0",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "gaps")).count() > 0
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_query", "--data", odd_dir])
    with pytest.raises(SystemExit, match="column game_id is missing"):
        cli.main(["full-report", "--rounds", ratings_path, "--ratings", ratings_path])


def test_cli_preview_shows_first_rows_of_full_result(spark, tmp_path, capsys):
    tables_dir = write_tables(
        tmp_path, games=[make_game_row(n, [f"player{n:03d}"], None) for n in range(300)]
    )
    cli.main(["query", "games_played", "--data", tables_dir, "--show", "2"])
    assert re.findall(r"player\d+", capsys.readouterr().out) == [
        "player000",
        "player001",
    ]


def test_cli_does_not_overwrite_input(spark, tmp_path, capsys):
    write_table(tmp_path / "rounds" / "part.parquet", "rounds", make_round_rows())
    with pytest.raises(SystemExit):
        cli.main(
            [
                "migrate-rounds",
                "--datasets",
                str(tmp_path / "rounds"),
                "--output",
                f"{tmp_path}/rounds/",
            ]
        )
    assert "both read and written" in capsys.readouterr().err
    assert (tmp_path / "rounds" / "part.parquet").exists()


def test_ingest_limits_log_bytes_per_task(spark, sample_dir, tmp_path):
    logs_path = f"{sample_dir}/game_logs.parquet"
    n_tasks = 5 * spark.sparkContext.defaultParallelism
    text_bytes = sum(
        len(row["log_text"].encode()) for row in read_rows(sample_dir, "game_logs")
    )
    with settings(spark, {TASK_LOG_BYTES.key: str(text_bytes // n_tasks)}):
        result = ingest.ingest_turns(spark, logs_path, str(tmp_path / "bounded"))
    rows_per_task = Counter()
    for path in tmp_path.rglob("part-*.parquet"):
        rows_per_task[path.name.split("-")[1]] += pq.read_metadata(path).num_rows
    assert max(rows_per_task.values()) < 2.5 * rows_per_task.total() / n_tasks
    assert_same_rows(
        result.rows,
        collect_dicts(
            ingest.ingest_turns(spark, logs_path, str(tmp_path / "plain")).rows
        ),
    )
