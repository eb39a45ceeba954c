"""Validate logged moves against the rules of play.

Each move is validated against the logged state immediately before it, so one violation does not cascade through the
rest of the round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tricktally.functions.cards import DECK, DOG, DRAGON, HAND_SIZE, MAHJONG, card_mask
from tricktally.functions.expressions import (
    with_columns,
    matching_names_sql,
    to_sql_literals,
)
from tricktally.functions.masks import holds_any, mask_of
from tricktally.ingest.cutting import split_all_files_into_rounds, with_sections
from tricktally.ingest.events import explode_moves
from tricktally.ingest.head import with_deal, with_exchange
from tricktally.operators.parallelism import shuffle_partitions
from tricktally.operators.seats import SEATS
from tricktally.operators.sequences import Sequences
from tricktally.play.combinations import play_features
from tricktally.play.top_play import OWN_PLAY, TOP_PLAY, beats, with_top_play
from tricktally.play.wishes import with_wish

_IS_TURN = "kind IN ('play', 'pass')"
_IS_RESPONSE = "NOT leads AND combination != 'invalid' AND previous.combination != 'invalid' AND NOT has_dog"
_SAME_SHAPE = "(combination = previous.combination AND n_cards = previous.n_cards)"
_DRAGON_ON_TOP = f"(previous.played <=> {mask_of([DRAGON])}L)"

RULES = {
    "card_not_held": f"""played & ~hand != 0 OR (bit_count(played) < n_cards AND exists(
        cards_played, card -> card NOT IN ({to_sql_literals(DECK)}) AND NOT array_contains(foreign_codes[seat], card)))""",
    "invalid_combination": "combination = 'invalid'",
    "out_of_turn": f"{_IS_TURN} AND NOT is_due AND NOT combination <=> 'bomb'",
    "pass_on_lead": "kind = 'pass' AND leads AND is_due",
    "dog_not_led": "has_dog AND NOT leads",
    "wrong_combination": f"{_IS_RESPONSE} AND combination != 'bomb' AND NOT {_SAME_SHAPE}",
    "too_low": f"{_IS_RESPONSE} AND (combination = 'bomb' OR {_SAME_SHAPE}) AND NOT {beats(OWN_PLAY, TOP_PLAY)}",
    "wish_ignored": f"{_IS_TURN} AND is_due AND NOT fulfils_wish AND can_fulfil",
    "wish_without_mahjong": "kind = 'wish' AND last_turn.has_mahjong IS NOT TRUE",
    "late_call": "kind = 'call' AND n_laid > 0",
    "gift_without_dragon": f"kind = 'dragon' AND NOT {_DRAGON_ON_TOP}",
    "dragon_to_own_team": f"kind = 'dragon' AND {_DRAGON_ON_TOP} AND previous.seat % 2 = seat % 2",
}


def illegal_play_audit(logs: DataFrame) -> DataFrame:
    """Return one row per move and violated rule in ``RULES``, or after_round_end for a turn after the round is over.

    Every move of every round is validated, regardless of other errors in its file. If a round's header is malformed,
    the hands are unknown: its first move is flagged head_unreadable, and only rules that do not need hands are applied.
    """
    # Each round is parsed from a single field of a single row, so its moves always fit in one task.
    sequences = Sequences(["file_path", "round"], ["move_no"], stretch=None)
    moves = with_wish(
        _with_due_seat(with_top_play(_moves_with_hands(logs), sequences), sequences),
        sequences,
    )
    round_ended = "(is_out[0] AND is_out[2]) OR (is_out[1] AND is_out[3])"
    checks = {**RULES, "head_unreadable": "move_no = 0 AND start_hands[0] IS NULL"}
    violations = f"if({_IS_TURN} AND ({round_ended}), array('after_round_end'), {matching_names_sql(checks)})"
    return moves.selectExpr(
        "file_path",
        "round",
        "move_no",
        f"explode({violations}) AS rule",
        "kind",
        "seat",
        "player",
        "cards_played",
    )


def _moves_with_hands(logs: DataFrame) -> DataFrame:
    """Return one row per move, with the ``played`` and ``hand`` card masks and the ``goes_out`` flag."""
    # Repartition the raw text here so the windows below avoid shuffling the much larger exploded moves.
    round_texts = split_all_files_into_rounds(logs).repartition(
        shuffle_partitions(logs.sparkSession), "file_path", "round"
    )
    round_texts = with_exchange(with_deal(with_sections(round_texts)))
    start_hands = F.array(*(card_mask(f"hands[{seat}]") for seat in SEATS))
    unknown_codes = f"transform(hands, cards -> filter(cards, card -> card NOT IN ({to_sql_literals(DECK)})))"
    round_texts = with_columns(
        round_texts, start_hands=start_hands, foreign_codes=unknown_codes
    )
    moves = explode_moves(
        round_texts, "file_path", "round", "start_hands", "foreign_codes"
    )
    moves = with_columns(
        moves.withColumnRenamed("cards", "cards_played"), **play_features()
    )

    seat_window = Window.partitionBy("file_path", "round", "seat").orderBy("move_no")
    preceding_window = seat_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = seat_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    moves = with_columns(
        moves,
        gone=F.bit_or("played").over(preceding_window),
        n_laid=F.sum("n_cards").over(seat_window),
        last_own_turn=F.expr(f"max(if({_IS_TURN}, move_no, NULL))").over(
            unbounded_window
        ),
    )
    moves = with_columns(moves, hand="start_hands[seat] & ~coalesce(gone, 0)")
    # An unknown or misparsed hand never empties, so a seat also goes out if it has played enough cards by its last turn.
    is_out_by_count = f"move_no = last_own_turn AND n_laid >= coalesce(bit_count(start_hands[seat]), {HAND_SIZE})"
    return with_columns(
        moves,
        goes_out=f"kind = 'play' AND (hand & ~played = 0 OR ({is_out_by_count}))",
        is_play=f"if({_IS_TURN}, kind = 'play', NULL)",
        has_dog=f"array_contains(cards_played, '{DOG}')",
    )


def _with_due_seat(moves: DataFrame, sequences: Sequences) -> DataFrame:
    """Add ``is_due``: whether it is this seat's turn.

    The Mahjong holder starts (or any seat, if unknown). The turn then goes to the next active seat, counting from the
    partner after the Dog.
    """
    turn_struct = (
        f"struct(move_no, seat, has_dog, {holds_any('played', MAHJONG)} AS has_mahjong)"
    )
    moves = sequences.scan(
        moves, latest={"last_turn": f"if({_IS_TURN}, {turn_struct}, NULL)"}
    )
    openers = (
        f"if({holds_any(f'start_hands[{seat}]', MAHJONG)}, {seat}, NULL)"
        for seat in SEATS
    )
    next_seats = (
        f"(last_turn.seat + {offset} + if(last_turn.has_dog, 1, 0)) % 4"
        for offset in (1, 2, 3, 4)
    )
    active_seats = (f"if(is_out[{seat}], NULL, {seat})" for seat in next_seats)
    expected_seat = f"if(last_turn IS NULL, coalesce({', '.join(openers)}), coalesce({', '.join(active_seats)}))"
    return with_columns(moves, is_due=f"coalesce(seat = {expected_seat}, true)")
