"""Reports on the round archive, grouped by player rating. Input rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.calls import call_type
from tricktally.functions.elo import stratum
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.functions.statistics import wilson_interval
from tricktally.operators.rates import share_of
from tricktally.operators.sequences import Sequences
from tricktally.rating.replay import Replay
from tricktally.rating.saved import aggregate_with_rating, with_rating
from tricktally.sources.scratch import checkpoint

ELO_BAND = 50

_HAND_AND_WIN_AGGREGATES = {"hands": "count(*)", "wins": "count_if(out_pos = 1)"}


def sum_call_rates(partial_counts: DataFrame, by: str = "stratum") -> DataFrame:
    """Sum partial ``hands`` and ``wins`` counts per ``by`` and call type, and compute ``win_rate``."""
    totals = partial_counts.groupBy(by, "call_type").agg(
        *to_aliased_columns(hands="sum(hands)", wins="sum(wins)")
    )
    return with_columns(totals, win_rate="wins / hands")


def call_rates(rounds: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the rate of going out first per call type and stratum of the saved ratings."""
    return sum_call_rates(_calls_per_player(rounds, ratings))


def rates_by_rating_band(rounds: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return call frequency and win rate per 50-point rating band, with 95% Wilson intervals for the win rate."""
    rated_calls = _calls_per_player(rounds, ratings).filter("elo IS NOT NULL")
    band_rates = sum_call_rates(
        with_columns(
            rated_calls, elo_band=f"int(floor(elo / {ELO_BAND}) * {ELO_BAND})"
        ),
        by="elo_band",
    )
    ci_low, ci_high = wilson_interval("wins", "hands")
    band_rates = with_columns(
        band_rates, share=share_of("hands", "elo_band"), ci_low=ci_low, ci_high=ci_high
    )
    return band_rates.select(
        "elo_band",
        "call_type",
        "hands",
        "share",
        "wins",
        "win_rate",
        "ci_low",
        "ci_high",
    )


def rates_by_rating_at_the_time(rounds: DataFrame, games: DataFrame) -> DataFrame:
    """Return call win rates by each player's pre-game rating, which avoids look-ahead bias.

    This is an as-of join: ratings and hands are unioned into one timeline per player, and ratings are forward-filled.
    """
    history = Replay(games, order=["game_id", "split_no"]).history()
    hands = (
        rounds.groupBy(
            *to_aliased_columns(
                player_id="player", game_id="game_id", call_type=call_type()
            )
        ).agg(*to_aliased_columns(**_HAND_AND_WIN_AGGREGATES))
        # A negative game_no sorts hands before the ratings of the same game id, whose game_no starts at 1.
        .selectExpr(
            "*", "-bigint(find_in_set(call_type, 'grand,small,none')) AS game_no"
        )
    )
    # Only a player's first rating and later stratum changes can affect the result.
    stratum_changes = history.filter(
        (history["game_no"] == 1) | (stratum("elo_after") != stratum("elo_before"))
    )
    ratings = stratum_changes.select("player_id", "game_id", "game_no", "elo_after")
    timeline = checkpoint(hands.unionByName(ratings, allowMissingColumns=True))
    player_sequences = Sequences.by_quantiles(
        timeline, ["player_id"], ["game_id", "game_no"]
    )
    rated_hands = player_sequences.scan(timeline, latest={"elo": "elo_after"}).filter(
        "hands IS NOT NULL"
    )
    return sum_call_rates(with_columns(rated_hands, stratum=stratum()))


def elo_strata(rounds: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each stratum's hand, player and game counts, and its player with the most hands."""
    player_stats = (
        aggregate_with_rating(rounds, ratings, [], hands="count(*)")
        .groupBy("stratum")
        .agg(
            *to_aliased_columns(
                hands="sum(hands)",
                n_players="count(*)",
                mean_elo="sum(elo * hands) / sum(hands)",
                top_player="min_by(player, struct(-hands, player))",
                top_player_hands="max(hands)",
            )
        )
    )
    games_by_stratum = with_rating(rounds.select("player", "game_id"), ratings).groupBy(
        "stratum"
    )
    strata = player_stats.join(
        games_by_stratum.agg(*to_aliased_columns(n_games="count(DISTINCT game_id)")),
        "stratum",
    )
    return with_columns(strata, share=share_of("hands")).select(
        "stratum",
        "hands",
        "n_players",
        "n_games",
        "share",
        "mean_elo",
        "top_player",
        "top_player_hands",
    )


def _calls_per_player(rounds: DataFrame, ratings: DataFrame) -> DataFrame:
    return aggregate_with_rating(
        with_columns(rounds, call_type=call_type()),
        ratings,
        ["call_type"],
        **_HAND_AND_WIN_AGGREGATES,
    )
