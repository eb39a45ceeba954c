"""Read-only queries that enrich players and games with saved ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tricktally.functions.elo import INITIAL_ELO, expected_score, stratum, winners_score
from tricktally.functions.expressions import (
    Expression,
    with_columns,
    to_aliased_columns,
)
from tricktally.games.results import get_latest_results, filter_ratable_games
from tricktally.operators.lookup import lookup, lookup_computed
from tricktally.operators.parallelism import tasks_for
from tricktally.operators.sequences import Sequences
from tricktally.rating.elo import filter_established_players
from tricktally.sources.scratch import checkpoint_with_metrics

# A win is an upset if the winners' expected score is below this threshold.
UPSET_THRESHOLD = 0.4
CALIBRATION_STEP_PCT = 5


def with_rating(df: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add the ``elo`` and ``stratum`` of each row's ``player``."""
    return with_columns(
        lookup(df, _ratings_by_player(ratings), "player"), stratum=stratum()
    )


def aggregate_with_rating(
    df: DataFrame, ratings: DataFrame, by: Sequence[str], **measures: Expression
) -> DataFrame:
    """Aggregate per ``player`` and ``by``, then add ``elo`` and ``stratum``.

    Prefer this to ``with_rating`` for reports that only need counts: rows for skewed player keys are partially
    aggregated before any shuffle.
    """
    totals = df.groupBy("player", *by).agg(*to_aliased_columns(**measures))
    return with_columns(
        totals.join(_ratings_by_player(ratings), "player", "left"), stratum=stratum()
    )


def rated_games(games: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each game's latest result with mean team ratings and the winners' ``expected`` score.

    Results without two teams are excluded.
    """
    game_players = filter_ratable_games(get_latest_results(games)).selectExpr(
        "*", "posexplode(concat(winners, losers)) AS (place, player)"
    )
    elo_or_default = f"coalesce(elo, {INITIAL_ELO}D)"
    team_ratings = (
        with_rating(game_players, ratings)
        .repartition(tasks_for(games.sparkSession, games.count()), "game_id")
        .groupBy("game_id", "winners", "losers", "draw")
        .agg(
            *to_aliased_columns(
                winners_elo=f"avg(if(place < size(winners), {elo_or_default}, NULL))",
                losers_elo=f"avg(if(place >= size(winners), {elo_or_default}, NULL))",
                n_unrated="int(count_if(elo IS NULL))",
            )
        )
    )
    return with_columns(
        team_ratings, expected=expected_score("winners_elo", "losers_elo")
    )


def team_scores(games: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per rated game and team, with ``names``, ``opponents`` and ``expected`` and ``actual`` scores."""
    game_scores = with_columns(
        rated_games(games, ratings),
        score=winners_score(),
        losers_expected=expected_score("losers_elo", "winners_elo"),
    )
    return game_scores.selectExpr(
        "game_id",
        """stack(2, winners, losers, expected, score, losers, winners, losers_expected, 1 - score)
           AS (names, opponents, expected, actual)""",
    )


def elo_expected(games: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each game's team ratings, expected score and upset flag."""
    scored = with_columns(
        rated_games(games, ratings), upset=f"draw = 0 AND expected < {UPSET_THRESHOLD}D"
    )
    return scored.select(
        "game_id", "winners_elo", "losers_elo", "expected", "n_unrated", "upset"
    )


def elo_calibration(games: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compare expected and actual scores in buckets of five percentage points."""
    bucket = f"int(floor(100 * expected / {CALIBRATION_STEP_PCT} + 0.5D) * {CALIBRATION_STEP_PCT})"
    return (
        team_scores(games, ratings)
        .groupBy(*to_aliased_columns(expected_pct=bucket))
        .agg(
            *to_aliased_columns(
                n_sides="count(*)",
                mean_expected="avg(expected)",
                mean_actual="avg(actual)",
            )
        )
    )


def leaderboard(ratings: DataFrame, counts: DataFrame) -> DataFrame:
    """Return all established players with their rank, the share of players rated below them and their stratum.

    Ranks come from a running count over the distinct ratings, which avoids sorting all players in a single task.
    """
    players, metrics = checkpoint_with_metrics(
        filter_established_players(ratings, counts), total="count(*)"
    )
    n_players = metrics["total"]
    rating_counts = players.groupBy("elo").agg(*to_aliased_columns(tied="count(*)"))
    ranks = Sequences.by_quantiles(players, [], ["elo"]).scan(
        rating_counts, sums={"below": "tied"}
    )
    return lookup_computed(players, ranks, "elo").select(
        *players.columns,
        *to_aliased_columns(
            place=f"{n_players} - below - tied + 1",
            share_below=f"try_divide(below, {n_players})",
            stratum=stratum(),
        ),
    )


def _ratings_by_player(ratings: DataFrame) -> DataFrame:
    return ratings.selectExpr("player_id AS player", "elo")
