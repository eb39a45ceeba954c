"""Elo ratings, rating history and model evaluation, computed by replaying games in order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricktally.functions.elo import MIN_GAMES
from tricktally.functions.expressions import to_aliased_columns
from tricktally.rating.replay import Replay

K_FACTORS = (8, 16, 24, 32, 48, 64)


def elo_ratings(games: DataFrame) -> DataFrame:
    """Compute each player's final rating and game count from scratch, replaying games in delivery order."""
    return Replay(games).ratings().select("player_id", "elo", "n_games")


def elo_history(games: DataFrame) -> DataFrame:
    """Return each player's rating before and after each game, replaying games in delivery order."""
    return (
        Replay(games)
        .history()
        .select(
            "player_id", "game_no", "game_id", "split_no", "elo_before", "elo_after"
        )
    )


def elo_by_split(games: DataFrame) -> DataFrame:
    """Compute final and peak ratings, treating each split as an independent league."""
    return Replay(games, order=["game_id"], league=["split_no"]).ratings()


def elo_k_sweep(games: DataFrame, k_factors: Sequence[int] = K_FACTORS) -> DataFrame:
    """Compute the Brier score and log loss of next-game predictions for each K-factor."""
    k_factor_col = F.explode(F.lit(list(k_factors))).alias("k_factor")
    forecasts = Replay(
        games.select("*", k_factor_col), league=["k_factor"], k_factor="k_factor"
    ).forecasts()
    with_all_factors = forecasts.unionByName(
        games.sparkSession.range(1).select(k_factor_col), allowMissingColumns=True
    )
    return with_all_factors.groupBy("k_factor").agg(
        *to_aliased_columns(
            n_games="count(score)",
            brier="avg(pow(score - expected, 2))",
            log_loss="-avg(score * ln(expected) + if(score < 1, (1 - score) * ln(1 - expected), 0))",
        )
    )


def continued_ratings(games: DataFrame, saved_ratings: DataFrame) -> DataFrame:
    """Apply ``games`` to the saved ratings and return ``player_id`` and ``elo`` for all existing and new players."""
    updated_ratings = Replay(games, saved=saved_ratings).ratings()
    joined = updated_ratings.join(
        saved_ratings.selectExpr("player_id", "elo AS saved_elo"), "player_id", "full"
    )
    return joined.selectExpr("player_id", "coalesce(elo, saved_elo) AS elo")


def filter_established_players(
    ratings: DataFrame, counts: DataFrame, min_games: int = MIN_GAMES
) -> DataFrame:
    """Return ratings of players with at least ``min_games`` games, plus their max ``games_played`` in ``counts``."""
    eligible_counts = counts.filter(F.col("games_played") >= min_games)
    max_counts = eligible_counts.groupBy("player_id").agg(
        F.max("games_played").alias("games_played")
    )
    return ratings.join(max_counts, "player_id").select(
        "player_id", "elo", "games_played"
    )
