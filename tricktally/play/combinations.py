"""Classify each play's combination using bitwise operations on its card mask."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.cards import (
    ACES,
    CARD_VALUES,
    DOG,
    DRAGON,
    MAHJONG,
    PHOENIX,
    RANKS,
    SHORTEST_STRAIGHT,
    SUITS,
    card_mask,
)
from tricktally.functions.expressions import with_columns
from tricktally.functions.masks import ALL_RANKS, holds_any, mask_of, rank_masks
from tricktally.operators.seats import deduplicate_turns
from tricktally.schemas import TURN_KEY

ACE_VALUE = CARD_VALUES[ACES[0]]
DRAGON_VALUE = CARD_VALUES[DRAGON]


def play_features() -> dict:
    """Return the expressions over ``cards_played`` that ``with_combination`` requires. Both are null for a pass."""
    return {"n_cards": "array_size(cards_played)", "played": card_mask("cards_played")}


def with_combination(plays: DataFrame) -> DataFrame:
    """Add ``combination``: single, pair, triple, full_house, straight, steps, bomb or invalid; null for a pass.

    Except in bombs, the Phoenix is a wildcard for any rank from two to ace. The Mahjong is valid only in singles and
    straights.
    """
    plays = with_columns(plays, **rank_masks("played", "ranks"))
    plays = with_columns(
        plays,
        wild=holds_any("played", PHOENIX),
        # Use one bit per card value, so the Mahjong's bit is directly below the two's.
        value_bits=f"shiftleft(ranks_1, 2) | shiftleft(int({holds_any('played', MAHJONG)}), 1)",
    )
    plays = with_columns(
        plays, span="length(btrim(bin(value_bits), '0'))", n_ranks="bit_count(ranks_1)"
    )
    is_single_suit = " OR ".join(
        f"played & ~{mask_of(suit + rank for rank in RANKS)}L = 0" for suit in SUITS
    )
    return with_columns(
        plays,
        combination=f"""CASE
            WHEN played IS NULL THEN NULL
            WHEN bit_count(played) != n_cards THEN 'invalid'
            WHEN n_cards = 1 THEN 'single'
            WHEN {holds_any("played", DOG, DRAGON)} THEN 'invalid'
            WHEN n_cards = 4 AND ranks_4 != 0 THEN 'bomb'
            WHEN n_cards >= {SHORTEST_STRAIGHT} AND span = n_cards AND ({is_single_suit}) THEN 'bomb'
            WHEN n_cards >= {SHORTEST_STRAIGHT} AND span <= n_cards AND ranks_2 = 0
                 AND NOT (wild AND ranks_1 = {ALL_RANKS}) THEN 'straight'
            WHEN {holds_any("played", MAHJONG)} THEN 'invalid'
            WHEN n_ranks = 1 AND n_cards = 2 THEN 'pair'
            WHEN n_ranks = 1 AND n_cards = 3 THEN 'triple'
            WHEN n_ranks = 2 AND n_cards = 5 AND ranks_4 = 0 THEN 'full_house'
            WHEN n_ranks >= 2 AND n_cards = 2 * n_ranks AND span = n_ranks AND ranks_3 = 0 THEN 'steps'
            ELSE 'invalid' END""",
    )


def with_value(plays: DataFrame) -> DataFrame:
    """Add ``highest``, the maximum value the play can be declared at. Requires ``with_combination``.

    The Phoenix is assigned to the top of a straight where possible, and to the higher pair of a full house. Played as
    a single it has no fixed value, so the result is null.
    """

    def highest_bit_sql(mask: str) -> str:
        return f"(length(bin({mask})) - 1)"

    max_value = highest_bit_sql("value_bits")
    highest = f"""CASE
        WHEN combination = 'invalid' OR played = {mask_of([PHOENIX])}L THEN NULL
        WHEN played = {mask_of([DRAGON])}L THEN {DRAGON_VALUE}
        WHEN combination = 'full_house' AND ranks_3 != 0 THEN {highest_bit_sql("ranks_3")} + 2
        WHEN combination = 'straight' AND span < n_cards THEN least({max_value} + 1, {ACE_VALUE})
        ELSE {max_value} END"""
    return with_columns(plays, highest=highest)


def play_combinations(turns: DataFrame) -> DataFrame:
    """Return the card count and combination of every play, whether or not its cards were in the hand."""
    plays = deduplicate_turns(
        turns.filter("cards_played IS NOT NULL"), **play_features()
    )
    return with_combination(plays).select(*TURN_KEY, "n_cards", "combination")
