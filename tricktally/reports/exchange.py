"""Reports on the card exchange and its outcomes. Input rows are deduplicated, except in ``pass_rank_freq``."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame

from tricktally.functions.cards import (
    RANKS,
    card_bit,
    card_mask,
    deck_position,
    rank_label,
    rank_label_at,
)
from tricktally.functions.expressions import (
    with_columns,
    to_aliased_columns,
    to_sql_literals,
)
from tricktally.functions.masks import holds_bomb, ranks_held
from tricktally.operators.rates import share_of
from tricktally.operators.seats import pivot_by_round, deduplicate_seats, explode_seats


def pass_rank_freq(rounds: DataFrame) -> DataFrame:
    """Count how often each rank is passed to the left opponent, the partner and the right opponent."""
    passed_cards = rounds.selectExpr(
        "stack(3, 'left', deal_left, 'middle', deal_middle, 'right', deal_right) AS (direction, card)"
    )
    counts = passed_cards.groupBy(
        "direction", *to_aliased_columns(rank_label=rank_label("card"))
    ).agg(*to_aliased_columns(occurrences="count(*)"))
    return with_columns(counts, proportion=share_of("occurrences", "direction"))


def cards_given_to_callers(rounds: DataFrame) -> DataFrame:
    """Count the ranks that partners and opponents pass to a Grand caller, with the caller's win rate for each."""
    pass_columns = {
        f"to_{direction}": deck_position(f"deal_{direction}")
        for direction in ("left", "middle", "right")
    }
    callers = explode_seats(
        pivot_by_round(rounds, "gr_tichu", "out_pos", **pass_columns)
    ).filter("gr_tichu[seat] = 1")
    received_cards = callers.selectExpr(
        "out_pos[seat] = 1 AS won",
        """stack(3, 'opponent', to_left[(seat + 3) % 4],
                    'partner', to_middle[(seat + 2) % 4],
                    'opponent', to_right[(seat + 1) % 4]) AS (giver, position)""",
    ).filter("position IS NOT NULL")
    counts = received_cards.groupBy(
        "giver", *to_aliased_columns(rank_label=rank_label_at("position"))
    ).agg(*to_aliased_columns(gives="count(*)", caller_wins="count_if(won)"))
    return with_columns(counts, caller_win_rate="caller_wins / gives")


def bomb_origins(rounds: DataFrame) -> DataFrame:
    """Count hands and wins by bomb presence before and after the exchange, and by the logged ``bomb_received`` flag."""
    masks = deduplicate_seats(
        rounds,
        "bomb_received",
        "out_pos",
        dealt=card_mask("gr_cards", "extra_cards"),
        start=card_mask("start_cards"),
    )
    counts = masks.groupBy(
        *to_aliased_columns(
            dealt_bomb=holds_bomb("dealt"), start_bomb=holds_bomb("start")
        ),
        "bomb_received",
    ).agg(*to_aliased_columns(hands="count(*)", wins="count_if(out_pos = 1)"))
    return with_columns(counts, win_rate="wins / hands")


def wish_choices(rounds: DataFrame) -> DataFrame:
    """Count how often each wished rank was passed to the left, and how often the left opponent and partner hold it."""
    normalised_wish = (
        f"translate(trim(wish), '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    )
    pivoted_rounds = pivot_by_round(
        rounds,
        "out_pos",
        rank_no=f"find_in_set({normalised_wish}, '{','.join(RANKS)}')",
        hand=card_mask("start_cards"),
        to_left=card_bit("deal_left"),
    )
    wishes = with_columns(
        explode_seats(pivoted_rounds).filter("rank_no[seat] IS NOT NULL"),
        wished_rank=f"array('other', {to_sql_literals(RANKS)})[rank_no[seat]]",
        wished="shiftright(shiftleft(1, rank_no[seat]), 1)",
        given=ranks_held("to_left[seat]"),
        left_ranks=ranks_held("hand[(seat + 1) % 4]"),
        partner_ranks=ranks_held("hand[(seat + 2) % 4]"),
    )
    return wishes.groupBy("wished_rank").agg(
        *to_aliased_columns(
            wishes="count(*)",
            gave_left="count_if(given & wished != 0)",
            left_holds="count_if(left_ranks & wished != 0)",
            partner_holds="count_if(partner_ranks & wished != 0)",
            wins="count_if(out_pos[seat] = 1)",
        )
    )
