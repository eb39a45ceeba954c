"""Rating and ranking queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricktally.plans import ratings
from tricktally.rating import beat_graph, elo, saved, strengths
from tricktally.sources.scratch import new_scratch_path
from tricktally.sources.tables import load, table_path


def publish_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all games to the saved ratings and publish those of players with at least ten games."""
    return ratings.publish_ratings(
        spark,
        games=table_path(data_dir, "games"),
        counts=table_path(data_dir, "player_games"),
        saved=table_path(data_dir, "ratings"),
        output=new_scratch_path(spark, "ratings"),
    )


def rounds_to_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratings directly from the round archive, for players with at least ten archived games."""
    return ratings.rate_archive(
        spark, table_path(data_dir, "rounds"), new_scratch_path(spark, "ratings")
    )


def elo_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's stored rating after each split they played in."""
    games_path = table_path(data_dir, "games")
    ratings_path = table_path(data_dir, "ratings")
    return ratings.resume_ratings(
        spark, games_path, new_scratch_path(spark, "ratings"), ratings_path
    )


def rerate_late_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings after each delivery, with late-arriving and corrected games applied in play order."""
    games_path = table_path(data_dir, "games")
    ratings_path = table_path(data_dir, "ratings")
    return ratings.rerate_late_games(
        spark, games_path, new_scratch_path(spark, "ratings"), ratings_path
    )


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rating from scratch, replaying games in delivery order."""
    return elo.elo_ratings(load(spark, data_dir, "games"))


def elo_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's rating before and after each game."""
    return elo.elo_history(load(spark, data_dir, "games"))


def elo_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratings, treating each split as an independent league."""
    return elo.elo_by_split(load(spark, data_dir, "games"))


def elo_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate next-game predictions for each K-factor."""
    return elo.elo_k_sweep(load(spark, data_dir, "games"))


def elo_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's expected score from the saved ratings."""
    return saved.elo_expected(
        load(spark, data_dir, "games"), load(spark, data_dir, "ratings")
    )


def elo_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual team scores with those predicted by the saved ratings."""
    return saved.elo_calibration(
        load(spark, data_dir, "games"), load(spark, data_dir, "ratings")
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all established players by saved rating."""
    return saved.leaderboard(
        load(spark, data_dir, "ratings"), load(spark, data_dir, "player_games")
    )


def fit_player_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ratings that are independent of game order."""
    return strengths.fit_player_strengths(load(spark, data_dir, "games"))


def beat_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by PageRank on the win/loss graph."""
    return beat_graph.beat_graph_rank(load(spark, data_dir, "games"))
