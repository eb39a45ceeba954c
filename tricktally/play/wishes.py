"""Track Mahjong wishes and determine when a player must fulfil one.

A wish is binding if it directly follows a play of the Mahjong and exactly matches a rank. Until a card of that rank is
played, the seat whose turn it is must play one if it has any legal play that contains it, including a bomb. Sets of
ranks are stored as bitmasks indexed by card value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.cards import PHOENIX, RANKS, SHORTEST_STRAIGHT, SUITS
from tricktally.functions.expressions import with_columns
from tricktally.functions.masks import ALL_RANKS, holds_any, rank_masks
from tricktally.operators.sequences import Sequences
from tricktally.play.combinations import ACE_VALUE


def with_wish(moves: DataFrame, sequences: Sequences) -> DataFrame:
    """Add ``fulfils_wish`` (the move plays the wished rank) and ``can_fulfil`` (the seat can fulfil an open wish).

    Requires ``hand``, ``last_turn`` and the columns added by ``with_top_play``.
    """
    rank_position = f"find_in_set(detail, '{','.join(RANKS)}')"
    is_binding = f"kind = 'wish' AND {rank_position} > 0 AND last_turn.has_mahjong AND last_turn.move_no = move_no - 1"
    wish = f"if({is_binding}, struct(move_no, {rank_position} + 1 AS value), NULL)"
    moves = sequences.scan(moves, latest={"wish": wish})
    moves = with_columns(
        moves, fulfils_wish="coalesce(bit_get(value_bits, wish.value) = 1, false)"
    )
    moves = sequences.scan(
        moves, latest={"fulfilled": "if(fulfils_wish, wish.move_no, NULL)"}
    )

    held_masks = {
        name: f"shiftleft({rank_mask}, 2)"
        for name, rank_mask in rank_masks("hand", "held").items()
    }
    moves = with_columns(
        moves, jokers=f"int({holds_any('hand', PHOENIX)})", **held_masks
    )
    holds_wished_rank = (
        "NOT fulfilled <=> wish.move_no AND bit_get(held_1, wish.value) = 1"
    )
    can_beat = (
        f"previous.combination != 'invalid' AND ({_can_follow()} OR {_can_bomb()})"
    )
    return with_columns(
        moves, can_fulfil=f"if({holds_wished_rank}, leads OR {can_beat}, false)"
    )


def _run_mask(top_value: str, length: str) -> str:
    """Build a SQL expression for the bitmask of ``length`` consecutive values ending at ``top_value``."""
    return f"shiftleft(shiftleft(1, {length}) - 1, {top_value} - {length} + 1)"


def _can_follow() -> str:
    """Build a SQL predicate: the hand can beat the top play with the same combination, using the wished rank.

    ``held_n`` has a bit set for each value held at least n times, so missing cards can be counted with ``bit_count``.
    """

    def missing_count_sql(value_mask: str, cards_per_value: int) -> str:
        return " + ".join(
            f"bit_count({value_mask} & ~held_{n})"
            for n in range(1, cards_per_value + 1)
        )

    def run_exists_sql(length: str, cards_per_value: int) -> str:
        return f"""exists(sequence(wish.value, {ACE_VALUE}), top -> top > to_beat
                          AND top - {length} + 1 BETWEEN 2 AND wish.value
                          AND {missing_count_sql(_run_mask("top", length), cards_per_value)} <= jokers)"""

    values = f"sequence(2, {ACE_VALUE})"
    has_full_house = f"""exists({values}, triple -> triple > to_beat AND exists({values}, pair -> pair != triple
        AND wish.value IN (triple, pair)
        AND {missing_count_sql("shiftleft(1, triple)", 3)} + {missing_count_sql("shiftleft(1, pair)", 2)} <= jokers))"""
    return f"""CASE previous.combination
                   WHEN 'single' THEN {run_exists_sql("1", 1)}
                   WHEN 'pair' THEN {run_exists_sql("1", 2)}
                   WHEN 'triple' THEN {run_exists_sql("1", 3)}
                   WHEN 'straight' THEN {run_exists_sql("previous.n_cards", 1)}
                   WHEN 'steps' THEN {run_exists_sql("int(previous.n_cards / 2)", 2)}
                   WHEN 'full_house' THEN {has_full_house} END"""


def _can_bomb() -> str:
    """Build a SQL predicate: the hand holds a bomb that contains the wished rank and beats the top play."""

    def beats_top_play_sql(length: str, top_value: str) -> str:
        return f"(previous.combination != 'bomb' OR array({length}, double({top_value})) > array(previous.n_cards, to_beat))"

    suit_masks = ", ".join(
        f"shiftleft(shiftright(hand, {n * len(RANKS)}) & {ALL_RANKS}, 2)"
        for n in range(len(SUITS))
    )
    has_straight_flush = f"""exists(sequence({SHORTEST_STRAIGHT}, {len(RANKS)}), n -> exists(sequence(wish.value, {ACE_VALUE}),
        top -> top - n + 1 BETWEEN 2 AND wish.value AND {beats_top_play_sql("n", "top")}
               AND exists(array({suit_masks}), suit -> {_run_mask("top", "n")} & ~suit = 0)))"""
    return f"((bit_get(held_4, wish.value) = 1 AND {beats_top_play_sql('4', 'wish.value')}) OR {has_straight_flush})"
