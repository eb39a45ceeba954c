"""Diagnose cards that were logged as played but were not in the player's hand."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.cards import DECK
from tricktally.functions.expressions import (
    with_columns,
    to_aliased_columns,
    to_sql_literals,
)
from tricktally.operators.lookup import lookup_computed
from tricktally.operators.seats import SEATS
from tricktally.schemas import ROUND_KEY, TURN_KEY


def corrupt_card_audit(turns: DataFrame) -> DataFrame:
    """Return each corrupt card with its ``cause``.

    The cause is unknown_code, already_played, other_seat (which also sets ``holder_seat``) or never_seen.
    """
    corrupt_cards = turns.selectExpr(
        *TURN_KEY, "seat", "explode(corrupt_cards) AS card"
    ).distinct()
    first_turn_exprs = ", ".join(
        f"min(if(seat = {seat}, turn, NULL))" for seat in SEATS
    )
    first_held_turns = (
        lookup_computed(
            turns, corrupt_cards.select(*ROUND_KEY).distinct(), ROUND_KEY, "left_semi"
        )
        .selectExpr(*TURN_KEY, "seat", "explode(cards) AS card")
        .groupBy(*ROUND_KEY, "card")
        .agg(*to_aliased_columns(first_held=f"array({first_turn_exprs})"))
    )
    other_holders = ", ".join(
        f"if(seat != {other_seat} AND first_held[{other_seat}] IS NOT NULL, {other_seat}, NULL)"
        for other_seat in SEATS
    )
    audited = with_columns(
        corrupt_cards.join(first_held_turns, [*ROUND_KEY, "card"], "left"),
        holder=f"coalesce({other_holders})",
    )
    audited = with_columns(
        audited,
        cause=f"""CASE WHEN card NOT IN ({to_sql_literals(DECK)}) THEN 'unknown_code'
                       WHEN first_held[seat] <= turn THEN 'already_played'
                       WHEN holder IS NOT NULL THEN 'other_seat'
                       ELSE 'never_seen' END""",
    )
    holder_seat = "if(cause = 'other_seat', holder, NULL)"
    return audited.select(
        *TURN_KEY, "card", "seat", "cause", *to_aliased_columns(holder_seat=holder_seat)
    )
