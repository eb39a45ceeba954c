"""Jobs that write and maintain the game result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tricktally import schemas
from tricktally.archive.reruns import get_latest_runs
from tricktally.games.outcomes import game_outcomes, diff_outcomes
from tricktally.games.results import games_played, get_latest_results, split_summary
from tricktally.operators.seats import deduplicate_seats
from tricktally.sources import files
from tricktally.sources.deliveries import read_deliveries, write_deliveries
from tricktally.sources.legacy import read_rounds, union_games
from tricktally.sources.scratch import checkpoint
from tricktally.sources.stored import GAME_ID_PARTITIONING, StoredTable
from tricktally.sources.tables import read_validated, save


def write_outcomes(spark: SparkSession, rounds: str, output: str) -> DataFrame:
    """Write the outcome of every game in a round dataset, overwriting existing output."""
    return save(game_outcomes(read_rounds(spark, rounds)), output)


def write_games_played(spark: SparkSession, games: str, output: str) -> DataFrame:
    """Write each player's game counts, using the latest result of each game."""
    return save(
        games_played(get_latest_results(read_deliveries(spark, games).usable_games())),
        output,
    )


def combine_splits(spark: SparkSession, deliveries: str, output: str) -> DataFrame:
    """Combine a directory of per-split game datasets into ``output``/games and return a summary of each split.

    Unreadable datasets are skipped and listed in ``output``/skipped, and ``output``/files records the status of every
    file. If all datasets are skipped, the existing combined games are left unchanged.
    """
    inputs = read_deliveries(spark, deliveries)
    save(inputs.skipped_table(), files.join(output, "skipped"))
    save(inputs.verdicts, files.join(output, "files"))
    combined_df = (
        inputs.games
        if inputs.all_skipped
        else save(inputs.games, files.join(output, "games"))
    )
    return split_summary(combined_df)


def migrate_games(
    spark: SparkSession, datasets: Sequence[str], output: str
) -> DataFrame:
    """Migrate legacy or current outcome datasets to the directory of splits that the rating jobs read.

    Ratings depend on the order of games, so list the datasets oldest first.
    """
    games_df = union_games(spark, datasets)
    schemas.check_required(games_df, schemas.GAMES)
    return write_deliveries(games_df, output)


def outcomes_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the incrementally updated outcomes table at ``path``."""
    return StoredTable(
        spark, path, schemas.OUTCOMES, key=["game_id"], part=GAME_ID_PARTITIONING
    )


def refresh_outcomes(
    spark: SparkSession, rounds: str, reruns: str, output: str
) -> DataFrame:
    """Incrementally update the outcomes at ``output`` from reparsed games and return the changes.

    The first call initializes the table from ``rounds``. After that only the games in ``reruns``, which holds all runs
    to date, are computed and written. The job is idempotent and ignores duplicate rows.
    """
    table = outcomes_table(spark, output)
    if not table.steps():
        table.write(
            0,
            game_outcomes(
                deduplicate_seats(read_rounds(spark, rounds), "player", "score")
            ),
        )
    reruns_df = read_validated(spark, reruns, schemas.RERUN_ROUNDS)
    new_outcomes_df = game_outcomes(
        get_latest_runs(deduplicate_seats(reruns_df, "player", "score", "run_no"))
    )
    changes_df = checkpoint(
        diff_outcomes(table.rows_of(reruns_df.select("game_id")), new_outcomes_df)
    )
    if not changes_df.isEmpty():
        is_delete = changes_df["change_type"] == "delete"
        table.write(
            table.next_step(),
            changes_df.filter(~is_delete),
            removed=changes_df.filter(is_delete),
        )
    return changes_df
