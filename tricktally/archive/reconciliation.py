"""Reconciliation of the turns table against the round archive. Duplicate rows are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.cards import card_mask
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.functions.masks import card_set_key
from tricktally.operators.lookup import lookup_computed
from tricktally.operators.seats import deduplicate_seats, deduplicate_turns
from tricktally.play.tricks import GOES_OUT
from tricktally.schemas import ROUND_KEY, SEAT_KEY


def reconcile_turns_rounds(turns: DataFrame, rounds: DataFrame) -> DataFrame:
    """Return a ``status`` for each round in either table, restricted to games that have turns.

    The status is only_turns, only_rounds, hand_mismatch (a seat's starting cards differ), finish_mismatch (a
    different seat, or none, goes out first) or match.
    """
    turns_with_mask = with_columns(turns, mask=card_mask("cards"))
    turns_by_seat = (
        deduplicate_turns(
            turns_with_mask,
            "seat",
            hand=card_set_key("mask", "cards"),
            goes_out=GOES_OUT,
        )
        .groupBy(*SEAT_KEY)
        .agg(
            *to_aliased_columns(
                turns="count(*)",
                first_hand="min_by(hand, turn)",
                out_turn="min(if(goes_out, turn, NULL))",
            )
        )
    )
    filtered_rounds = lookup_computed(
        rounds, turns.select("game_id").distinct(), "game_id", "left_semi"
    )
    filtered_rounds = with_columns(filtered_rounds, mask=card_mask("start_cards"))
    archived_seats = deduplicate_seats(
        filtered_rounds, "out_pos", start_hand=card_set_key("mask", "start_cards")
    )
    joined_by_round = turns_by_seat.join(archived_seats, SEAT_KEY, "full").groupBy(
        *ROUND_KEY
    )
    return joined_by_round.agg(
        *to_aliased_columns(
            status="""CASE WHEN count(out_pos) = 0 THEN 'only_turns'
                           WHEN count(turns) = 0 THEN 'only_rounds'
                           WHEN bool_or(first_hand != start_hand) THEN 'hand_mismatch'
                           WHEN min_by(out_pos, out_turn) = 1 THEN 'match'
                           ELSE 'finish_mismatch' END""",
            n_turns="coalesce(sum(turns), 0)",
            n_seats="count(out_pos)",
        )
    )
