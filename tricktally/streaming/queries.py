"""Run the streaming jobs on the tables in a data directory until all available input is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricktally.sources.scratch import new_scratch_path
from tricktally.sources.tables import table_path
from tricktally.streaming import games, logs, rounds


def stream_ingest_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the rounds from all logs, processing each file exactly once."""
    result = logs.keep_rounds(
        spark, table_path(data_dir, "game_logs"), new_scratch_path(spark, "stream")
    )
    return result.rows.drop("split_no")


def stream_ingest_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the turns from each game's latest log."""
    return logs.keep_turns(
        spark, table_path(data_dir, "game_logs"), new_scratch_path(spark, "stream")
    )


def stream_game_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute game outcomes from rounds that may be late, out of order or duplicated."""
    return rounds.keep_outcomes(
        spark, table_path(data_dir, "rounds"), new_scratch_path(spark, "stream")
    )


def stream_call_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call win rates by rating stratum."""
    rounds_path = table_path(data_dir, "rounds")
    ratings_path = table_path(data_dir, "ratings")
    return rounds.keep_call_rates(
        spark, rounds_path, ratings_path, new_scratch_path(spark, "stream")
    )


def stream_seat_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each seat's play and pass counts with its result."""
    turns_path = table_path(data_dir, "turns")
    rounds_path = table_path(data_dir, "rounds")
    return rounds.keep_seat_activity(
        spark, turns_path, rounds_path, new_scratch_path(spark, "stream")
    )


def stream_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Elo ratings over the incoming splits, starting from the saved ratings."""
    games_path = table_path(data_dir, "games")
    ratings_path = table_path(data_dir, "ratings")
    return games.keep_ratings(
        spark, games_path, new_scratch_path(spark, "stream"), ratings_path
    )


def stream_latest_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid result for each game."""
    return games.keep_latest_games(
        spark, table_path(data_dir, "games"), new_scratch_path(spark, "stream")
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games and active players per play date."""
    return games.keep_daily_activity(
        spark, table_path(data_dir, "games"), new_scratch_path(spark, "stream")
    )


def stream_player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each player's games into sessions."""
    return games.keep_sessions(
        spark, table_path(data_dir, "games"), new_scratch_path(spark, "stream")
    )
