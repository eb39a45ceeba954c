"""Per-player and per-pair statistics, computed from deduplicated rows and the latest result of each game."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.games.results import appearances, get_latest_results
from tricktally.operators.seats import deduplicate_seats
from tricktally.operators.sequences import Sequences
from tricktally.rating.saved import team_scores, aggregate_with_rating

RESULTS = ("win", "loss", "draw")


def player_profiles(rounds: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each player's activity, calls made and won, mean finishing position and score, and saved rating."""
    return aggregate_with_rating(
        deduplicate_seats(rounds, "player", "gr_tichu", "tichu", "out_pos", "score"),
        ratings,
        by=[],
        hands="count(*)",
        n_games="count(DISTINCT game_id)",
        first_outs="count_if(out_pos = 1)",
        grand_calls="count_if(gr_tichu = 1)",
        grand_wins="count_if(gr_tichu = 1 AND out_pos = 1)",
        small_calls="count_if(gr_tichu = 0 AND tichu = 1)",
        small_wins="count_if(gr_tichu = 0 AND tichu = 1 AND out_pos = 1)",
        mean_out_pos="avg(out_pos)",
        mean_score="avg(score)",
    ).drop("stratum")


def partnership_records(games: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return each partnership's games, wins, draws, actual points and the points predicted by its ratings."""
    pairs = team_scores(games, ratings).filter(
        "size(names) = 2 AND array_min(names) != array_max(names)"
    )
    return pairs.groupBy(
        *to_aliased_columns(player_a="array_min(names)", player_b="array_max(names)")
    ).agg(
        *to_aliased_columns(
            n_games="count(*)",
            wins="count_if(actual = 1)",
            draws="count_if(actual = 0.5)",
            expected_points="sum(expected)",
            actual_points="sum(actual)",
        )
    )


def head_to_head(games: DataFrame) -> DataFrame:
    """Return the head-to-head record for each pair of opponents. A four-player game yields four matchups."""
    matchups = (
        get_latest_results(games)
        .selectExpr("*", "explode(array_distinct(winners)) AS winner")
        .selectExpr("*", "explode(array_distinct(losers)) AS loser")
        .filter("winner != loser")
    )
    # Two players who are both listed on both teams produce a row in each direction; count their game only once.
    matchups = with_columns(
        matchups,
        counts="winner < loser OR NOT (array_contains(winners, loser) AND array_contains(losers, winner))",
    )
    return matchups.groupBy(
        *to_aliased_columns(
            player_a="least(winner, loser)", player_b="greatest(winner, loser)"
        )
    ).agg(
        *to_aliased_columns(
            n_games="count_if(counts)",
            a_wins="count_if(draw = 0 AND winner < loser)",
            b_wins="count_if(draw = 0 AND winner > loser)",
            draws="count_if(draw = 1 AND counts)",
        )
    )


def win_streaks(games: DataFrame) -> DataFrame:
    """Return each player's longest winning and losing streaks and current streak, with games ordered by ID."""
    results = with_columns(
        appearances(get_latest_results(games), "game_id", "draw"),
        result="CASE WHEN draw = 1 OR in_winners = in_losers THEN 'draw' WHEN in_winners THEN 'win' ELSE 'loss' END",
    )
    # Gaps and islands: games in a streak share the same result and the same running count of other results.
    player_sequences = Sequences.by_quantiles(games, ["player_id"], ["game_id"])
    running_counts = player_sequences.scan(
        results,
        sums={f"not_{result}": f"int(result != '{result}')" for result in RESULTS},
    )
    streak_key = f"CASE result {' '.join(f'WHEN {result!r} THEN not_{result}' for result in RESULTS)} END"
    streaks = running_counts.groupBy(
        "player_id", "result", *to_aliased_columns(others_before=streak_key)
    ).agg(*to_aliased_columns(length="count(*)", last_game="max(game_id)"))
    return streaks.groupBy("player_id").agg(
        *to_aliased_columns(
            n_games="sum(length)",
            longest_win="max(if(result = 'win', length, 0))",
            longest_loss="max(if(result = 'loss', length, 0))",
            current_result="max_by(result, last_game)",
            current_length="max_by(length, last_game)",
        )
    )
