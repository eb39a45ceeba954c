"""Game-level queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricktally.games import scores
from tricktally.plans import games
from tricktally.sources.scratch import new_scratch_path
from tricktally.sources.tables import load, table_path


def game_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winners, losers and draw flag for each game in the round archive."""
    return games.write_outcomes(
        spark, table_path(data_dir, "rounds"), new_scratch_path(spark, "outcomes")
    )


def games_played(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games, wins, losses and draws per player."""
    return games.write_games_played(
        spark, table_path(data_dir, "games"), new_scratch_path(spark, "games-played")
    )


def game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team totals for each game."""
    return scores.game_totals(load(spark, data_dir, "rounds"))


def score_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals and lead changes for each round."""
    return scores.score_progression(load(spark, data_dir, "rounds"))


def round_score_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down round scores into call points and card points."""
    return scores.round_score_breakdown(load(spark, data_dir, "rounds"))


def refresh_game_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to the stored outcomes that result from reparsed games."""
    rounds_path = table_path(data_dir, "rounds")
    reruns_path = table_path(data_dir, "rerun_rounds")
    return games.refresh_outcomes(
        spark, rounds_path, reruns_path, new_scratch_path(spark, "outcomes")
    )
