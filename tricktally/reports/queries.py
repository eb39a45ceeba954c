"""Entry points that run each report against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricktally.plans import reports
from tricktally.reports import (
    by_rating,
    calls,
    cards,
    exchange,
    frequent_sets,
    hand_quality,
    special_cards,
)
from tricktally.sources.scratch import new_scratch_path
from tricktally.sources.tables import load, table_path


def full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 32 win and call rates by hand quality for low-rated, high-rated and all players."""
    return reports.full_report(
        spark, table_path(data_dir, "rounds"), table_path(data_dir, "ratings")
    )


def logs_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``full_report`` from the raw logs, deriving game outcomes and recomputing ratings first."""
    return reports.logs_to_report(
        spark,
        logs=table_path(data_dir, "game_logs"),
        counts=table_path(data_dir, "player_games"),
        saved=table_path(data_dir, "ratings"),
        output=new_scratch_path(spark, "report"),
    )


def special_cards_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often rated players pass a special card to an opponent, and the resulting win rate."""
    return reports.special_cards_report(
        spark, table_path(data_dir, "rounds"), table_path(data_dir, "ratings")
    )


def special_cards_whole_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``special_cards_report`` with wins determined from all seats, not just the rated holders."""
    rounds_path = table_path(data_dir, "rounds")
    ratings_path = table_path(data_dir, "ratings")
    return reports.special_cards_report(
        spark, rounds_path, ratings_path, whole_round=True
    )


def special_card_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each special card is passed in the exchange, and the win rate of the passing player's team."""
    return special_cards.special_card_routes(
        load(spark, data_dir, "rounds"), load(spark, data_dir, "ratings")
    )


def hand_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute strength metrics for each hand before and after the exchange, using the reports' card sets."""
    return hand_quality.hand_strength(load(spark, data_dir, "rounds"))


def top_cards_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most frequent cards in hands that went out first."""
    return cards.top_cards_report(load(spark, data_dir, "rounds"))


def card_win_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's lift on the probability of going out first."""
    return cards.card_win_lift(load(spark, data_dir, "rounds"))


def card_pair_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win rate for each pair of cards among the first eight."""
    return cards.card_pair_win_rates(load(spark, data_dir, "rounds"))


def deal_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each card is dealt to every seat with the expected frequency."""
    return cards.deal_fairness(load(spark, data_dir, "rounds"))


def frequent_winning_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the frequent card sets in winning hands."""
    return frequent_sets.frequent_winning_sets(load(spark, data_dir, "rounds"))


def pass_rank_freq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each rank is passed in each direction."""
    return exchange.pass_rank_freq(load(spark, data_dir, "rounds"))


def cards_given_to_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cards passed to Grand callers, and the resulting call success rate."""
    return exchange.cards_given_to_callers(load(spark, data_dir, "rounds"))


def bomb_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bombs that are dealt, or that are created or broken by the exchange."""
    return exchange.bomb_origins(load(spark, data_dir, "rounds"))


def wish_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ranks are wished for and which players the wish affects."""
    return exchange.wish_choices(load(spark, data_dir, "rounds"))


def call_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many top cards a hand needs for a call to pay off."""
    return calls.call_payoff(load(spark, data_dir, "rounds"))


def calls_by_score_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls and comebacks by the game's score gap."""
    return calls.calls_by_score_gap(load(spark, data_dir, "rounds"))


def elo_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rating stratum's share of the archive."""
    return by_rating.elo_strata(
        load(spark, data_dir, "rounds"), load(spark, data_dir, "ratings")
    )


def rates_by_rating_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call frequency and success rate for each rating band."""
    return by_rating.rates_by_rating_band(
        load(spark, data_dir, "rounds"), load(spark, data_dir, "ratings")
    )


def rates_by_rating_at_the_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call success rates by each player's point-in-time rating."""
    return by_rating.rates_by_rating_at_the_time(
        load(spark, data_dir, "rounds"), load(spark, data_dir, "games")
    )
