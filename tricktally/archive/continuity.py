"""Detect missing rounds and player substitutions within a game. Duplicate rows are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.operators.seats import deduplicate_seats
from tricktally.operators.sequences import Sequences
from tricktally.schemas import ROUND_KEY, SEAT_KEY


def round_gaps(rounds: DataFrame) -> DataFrame:
    """Return each maximal range of missing round numbers below a game's highest round."""
    game_sequences = Sequences.numbered(rounds, ["game_id"], "round")
    lagged_rounds = game_sequences.scan(
        rounds.select(*ROUND_KEY).distinct(), latest={"previous": "round"}
    )
    gaps = with_columns(
        lagged_rounds, first_missing="coalesce(previous + 1, 0)"
    ).filter("first_missing < round")
    return gaps.select(
        "game_id",
        "first_missing",
        *to_aliased_columns(
            last_missing="round - 1", n_missing="round - first_missing"
        ),
    )


def seat_substitutions(rounds: DataFrame) -> DataFrame:
    """Return each substitution, with the seat's prior cumulative score and whether the new player held it before."""
    seat_sequences = Sequences.numbered(rounds, ["game_id", "seat"], "round")
    seat_history = seat_sequences.scan(
        deduplicate_seats(rounds, "player", "score"),
        sums={"score_before": "score"},
        latest={"left_player": "player"},
    )
    player_changes = seat_history.filter("NOT left_player <=> player")
    player_changes = seat_sequences.within("player").scan(
        player_changes, sums={"earlier_arrivals": "1"}
    )
    return player_changes.filter("left_player IS NOT NULL").select(
        *SEAT_KEY,
        "left_player",
        *to_aliased_columns(new_player="player", returned="earlier_arrivals > 0"),
        "score_before",
    )
