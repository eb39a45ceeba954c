"""Entry points that load tables from a data directory and run the card play analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricktally.play import (
    choices,
    combinations,
    corrupt_cards,
    habits,
    hand_shapes,
    recount,
    rules,
)
from tricktally.play import tricks as trick_cutting
from tricktally.sources.tables import load


def play_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the combination of every play."""
    return combinations.play_combinations(load(spark, data_dir, "turns"))


def turn_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the legal plays at each turn, and flag forced passes and lowest available plays."""
    return choices.turn_choices(load(spark, data_dir, "turns"))


def fewest_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate call outcomes by the minimum number of plays needed to empty the starting hand."""
    return hand_shapes.fewest_plays(load(spark, data_dir, "rounds"))


def tricks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trick with its leader, last player and card points."""
    return trick_cutting.tricks(load(spark, data_dir, "turns"))


def recount_card_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each round's logged score with the card points in its tricks."""
    return recount.recount_card_points(
        load(spark, data_dir, "turns"), load(spark, data_dir, "rounds")
    )


def opening_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize opening plays and the opener's results."""
    return habits.opening_leads(
        load(spark, data_dir, "turns"), load(spark, data_dir, "rounds")
    )


def card_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how early each card is played and how often it is left in the hand."""
    return habits.card_timing(load(spark, data_dir, "turns"))


def pass_rates_in_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pass rates by rating stratum, who made the last play, and hand size."""
    return habits.pass_rates_in_play(
        load(spark, data_dir, "turns"), load(spark, data_dir, "ratings")
    )


def dragon_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which opponent receives the Dragon trick."""
    return habits.dragon_gifts(load(spark, data_dir, "turns"))


def corrupt_card_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every card that was played without being in the hand, with its cause."""
    return corrupt_cards.corrupt_card_audit(load(spark, data_dir, "turns"))


def illegal_play_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rule violation in the game logs."""
    return rules.illegal_play_audit(load(spark, data_dir, "game_logs"))


def match_play_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rule violation in the match logs. Violations are rare in matches, so each is worth reviewing."""
    return rules.illegal_play_audit(load(spark, data_dir, "match_logs"))
