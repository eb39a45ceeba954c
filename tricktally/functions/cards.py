"""Deck constants and column expressions for cards and hands.

A hand is either an array of card codes or a *mask*: a bigint with one bit per deck card. Masks discard duplicates,
order and unknown codes, and take only eight bytes per hand, so jobs convert arrays to masks before their first shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tricktally.functions.expressions import Expression, column, to_sql_literals

# Card codes used in the logs: a suit letter and a rank (B jack, D queen, K king, A ace), or a special card.
SUITS = ("B", "G", "R", "S")
RANKS = ("2", "3", "4", "5", "6", "7", "8", "9", "10", "B", "D", "K", "A")
MAHJONG = "Ma"
DOG = "Hu"
PHOENIX = "Ph"
DRAGON = "Dr"
# Report labels used in place of a rank for the special cards.
SPECIAL_LABELS = {MAHJONG: "1", DOG: "Dog", PHOENIX: "Phoenix", DRAGON: "Dragon"}

SPECIAL_CARDS = tuple(SPECIAL_LABELS)
SUIT_CARDS = tuple(suit + rank for suit in SUITS for rank in RANKS)
DECK = SUIT_CARDS + SPECIAL_CARDS


def of_rank(rank: str) -> tuple[str, ...]:
    """Return the four card codes of a rank."""
    return tuple(suit + rank for suit in SUITS)


# Card sets used by the reports to measure hand strength.
ACES = of_rank("A")
KINGS = of_rank("K")
DRAGON_PHOENIX = (DRAGON, PHOENIX)
TOP6 = DRAGON_PHOENIX + ACES
TOP8 = SPECIAL_CARDS + ACES
TOP10 = TOP6 + KINGS

# Card values from weakest to strongest; ranks map to the values 2 to 14.
CARD_VALUES = {
    DOG: 0,
    MAHJONG: 1,
    **{
        suit + rank: value
        for value, rank in enumerate(RANKS, start=2)
        for suit in SUITS
    },
    PHOENIX: 15,
    DRAGON: 16,
}

SHORTEST_STRAIGHT = 5
HAND_SIZE = 14
# Expected size of each card array in a valid row of the rounds table.
LIST_SIZES = {"gr_cards": 8, "extra_cards": 6, "start_cards": HAND_SIZE}


def card_array(cards: Iterable[str]) -> Column:
    """Return an array literal of card codes."""
    return F.expr(f"array({to_sql_literals(cards)})")


def count_cards(hand: Expression, cards: Iterable[str]) -> Column:
    """Count the distinct ``cards`` present in the ``hand`` array."""
    return F.array_size(F.array_intersect(column(hand), card_array(cards)))


def deck_position(card: str) -> Column:
    """Return a card's 1-based position in ``DECK``, or 0 for an unknown code."""
    return F.expr(_position_sql(card))


def rank_label_at(position: Expression) -> Column:
    """Return the rank label of the card at a ``deck_position``, or 'unknown' for position 0."""
    labels = ("unknown", *RANKS * len(SUITS), *SPECIAL_LABELS.values())
    return F.get(F.expr(f"array({to_sql_literals(labels)})"), column(position))


def rank_label(card: str) -> Column:
    """Return a card's rank label, or 'unknown' for a code that is not in the deck."""
    return rank_label_at(deck_position(card))


def card_value(card: str) -> Column:
    """Return a card's value from ``CARD_VALUES``, or null for an unknown code."""
    return F.get(
        F.expr(f"array(NULL, {', '.join(str(CARD_VALUES[code]) for code in DECK)})"),
        deck_position(card),
    )


def card_points(cards_col: str) -> Column:
    """Sum the points in a card array: 5 per five, 10 per ten or king, 25 for the Dragon and -25 for the Phoenix."""
    cards_by_points = {
        5: of_rank("5"),
        10: of_rank("10") + KINGS,
        25: [DRAGON],
        -25: [PHOENIX],
    }
    branches = " ".join(
        f"WHEN card IN ({to_sql_literals(codes)}) THEN {points}"
        for points, codes in cards_by_points.items()
    )
    return F.expr(
        f"aggregate({cards_col}, 0, (total, card) -> total + CASE {branches} ELSE 0 END)"
    )


def card_bit(card: str) -> Column:
    """Return the bitmask of a single card, or 0 for an unknown code."""
    return F.expr(_card_bit_sql(card))


def card_mask(*array_cols: str) -> Column:
    """Return the combined bitmask of the cards in one or more array columns.

    Spark interprets higher-order functions but uses codegen for other expressions, which is several times faster.
    The expression is therefore unrolled up to the expected array size, and only longer arrays use ``aggregate``.
    """

    def build_mask_sql(cards_col: str) -> str:
        expected_size = LIST_SIZES.get(cards_col, HAND_SIZE)
        unrolled_sql = " | ".join(
            _card_bit_sql(f"get({cards_col}, {index})")
            for index in range(expected_size)
        )
        aggregate_sql = f"aggregate({cards_col}, 0L, (mask, card) -> mask | {_card_bit_sql('card')})"
        return f"if(array_size({cards_col}) <= {expected_size}, {unrolled_sql}, {aggregate_sql})"

    return F.expr(" | ".join(map(build_mask_sql, array_cols)))


def _position_sql(card: str) -> str:
    """Build SQL that looks up a card's deck position by a numeric key, which is faster than searching strings.

    A string of up to four bytes is uniquely identified by its length and CRC32.
    """
    deck_keys = ",".join(
        str(len(code) << 32 | zlib.crc32(code.encode())) for code in DECK
    )
    card_key = f"shiftleft(bigint(octet_length({card})), 32) | crc32({card})"
    return f"int(array_position(CAST(split('{deck_keys}', ',') AS array<bigint>), {card_key}))"


def _card_bit_sql(card: str) -> str:
    return f"coalesce(shiftright(shiftleft(1L, {_position_sql(card)}), 1), 0L)"
