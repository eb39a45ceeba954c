"""Group each round's turns into tricks.

A play is a turn with non-null ``cards_played``; any other turn is a pass. Duplicate turns are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.cards import DOG, card_points
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.operators.seats import SEATS, deduplicate_turns
from tricktally.operators.sequences import Sequences
from tricktally.schemas import ROUND_KEY

GOES_OUT = "cards_played IS NOT NULL AND size(array_except(cards, cards_played)) = 0"

# Input columns required by ``with_table_state``, in addition to ``seat``.
TURN_FEATURES = {
    "is_play": "cards_played IS NOT NULL",
    "goes_out": GOES_OUT,
    "has_dog": f"array_contains(cards_played, '{DOG}')",
}


def turn_sequences(turns: DataFrame) -> Sequences:
    """Return a ``Sequences`` partitioned by round and ordered by turn."""
    return Sequences.numbered(turns, ROUND_KEY, "turn")


def with_table_state(
    turns: DataFrame, sequences: Sequences, *carry_cols: str
) -> DataFrame:
    """Add the state of the card table before each turn.

    ``is_out`` flags, by seat, who has already gone out. ``previous`` is the most recent earlier play, with its seat and
    the ``carry_cols`` columns. ``leads`` is true when no trick is open: nothing has been played yet, the last play was
    the Dog, or all other active players have passed on it.
    """
    out_exprs = {f"out_{seat}": f"int(goes_out AND seat = {seat})" for seat in SEATS}
    turns_with_counts = sequences.scan(
        turns, sums={"passes": "int(NOT is_play)", **out_exprs}
    )
    turns_with_counts = with_columns(
        turns_with_counts,
        is_out=f"array({', '.join(f'{name} > 0' for name in out_exprs)})",
    ).drop(*out_exprs)
    play_fields = ", ".join(["seat", "passes", "has_dog", *carry_cols])
    turns_with_previous = sequences.scan(
        turns_with_counts,
        latest={"previous": f"if(is_play, struct({play_fields}), NULL)"},
    )
    n_other_active = " + ".join(
        f"int(previous.seat != {seat} AND NOT is_out[{seat}])" for seat in SEATS
    )
    return with_columns(
        turns_with_previous,
        leads=f"previous IS NULL OR previous.has_dog OR passes - previous.passes >= {n_other_active}",
    )


def plays_in_tricks(turns: DataFrame, **derived_cols: str) -> DataFrame:
    """Return each play with its ``seat``, card ``points``, ``trick_no`` within the round and any ``derived_cols``."""
    sequences = turn_sequences(turns)
    turn_features = deduplicate_turns(
        turns,
        "seat",
        points=card_points("cards_played"),
        **TURN_FEATURES,
        **derived_cols,
    )
    plays = sequences.scan(
        with_table_state(turn_features, sequences).filter("is_play"),
        sums={"earlier_leads": "int(leads)"},
    )
    return with_columns(plays, trick_no="int(earlier_leads + int(leads) - 1)")


def tricks(turns: DataFrame) -> DataFrame:
    """Return one row per trick with its first turn, leader, last player, play count and card points."""
    by_trick = plays_in_tricks(turns).groupBy(*ROUND_KEY, "trick_no")
    return by_trick.agg(
        *to_aliased_columns(
            first_turn="min(turn)",
            leader_seat="min_by(seat, turn)",
            top_seat="max_by(seat, turn)",
            n_plays="int(count(*))",
            points="int(sum(points))",
        )
    )
