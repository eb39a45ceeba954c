"""Entry points that train and score each model on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricktally.learning import behaviour, card_values, play_policy, styles, winning
from tricktally.sources.tables import load


def learn_grand_call_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of going out first from the first eight cards."""
    return winning.learn_grand_call_advice(load(spark, data_dir, "rounds"))


def learn_midgame_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that the current player goes out first."""
    return winning.learn_midgame_winner(
        load(spark, data_dir, "turns"), load(spark, data_dir, "rounds")
    )


def learn_card_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the point value of each card in the starting hand."""
    return card_values.learn_card_values(load(spark, data_dir, "rounds"))


def learn_call_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a player makes a small Tichu call."""
    return behaviour.learn_call_behaviour(
        load(spark, data_dir, "rounds"), load(spark, data_dir, "ratings")
    )


def learn_partner_give(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the card that a player gives to the partner."""
    return behaviour.learn_partner_give(load(spark, data_dir, "rounds"))


def learn_player_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into four styles by their calling and giving behaviour."""
    return styles.learn_player_styles(load(spark, data_dir, "rounds"))


def learn_play_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn the policy of high-rated players and score all other players' turns against it."""
    return play_policy.learn_play_policy(
        load(spark, data_dir, "turns"), load(spark, data_dir, "ratings")
    )
