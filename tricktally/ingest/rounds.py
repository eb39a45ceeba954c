"""Parse round text into one row per seat: hands, gives, calls, finishing positions and scores.

The parser does not replay hands or split the body into lines. If all plays are valid, a seat with n cards goes out
on its n-th card, and an invalid play before that rejects the round anyway. A few searches over the whole body are
therefore enough to locate the end of the round and its first error. Columns named ``..._at`` hold these byte offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.expressions import with_columns
from tricktally.ingest import layout
from tricktally.ingest.cutting import with_sections
from tricktally.ingest.head import with_deal, with_exchange
from tricktally.ingest.verdicts import LAYOUT_ERROR_CASES, to_parse_result
from tricktally.operators.seats import SEATS

# Sentinel for events that never occur; greater than any real offset.
_NOT_FOUND_POSITION = 2**31 - 1

_REJECT_REASON_SQL = rf"""CASE {LAYOUT_ERROR_CASES}
    WHEN NOT score_line RLIKE r'{layout.SCORE_LINE}' THEN 'bad_score'
    WHEN fewest_gives < needed_gives THEN 'bad_pass'
    WHEN exists(before_wishes, line -> NOT line RLIKE r'\A(?:{layout.PLAY}|{layout.PASS})\z') THEN 'bad_wish'
    WHEN blank_at <= least(end_at, bad_play_at) THEN 'blank_line'
    WHEN bad_play_at <= end_at THEN 'bad_play'
    WHEN end_at = {_NOT_FOUND_POSITION} THEN 'unfinished_round' END"""


def parse_rounds(round_texts: DataFrame, strict: bool = True) -> DataFrame:
    """Parse round texts into seat rows. Split the result with ``verdicts.accepted`` and ``verdicts.get_rejected_rows``.

    A round is rejected with the first reason that applies: no_body, bad_head, bad_score, bad_pass, then the earliest
    of blank_line, bad_wish and bad_play up to the end of the round, and finally unfinished_round. Moves after the end
    and unrecognized lines are ignored.

    If ``strict`` is false, a seat's third give may be a card it does not hold, as in the legacy archive. That card is
    not transferred, the round continues with unequal hand sizes, and an extra ``bad_give`` column flags all its rows.
    """
    rounds = with_columns(
        _with_wishes(
            _with_valid_body_prefix(
                _with_plays(with_exchange(with_deal(with_sections(round_texts))))
            )
        ),
        score_line=r"substring_index(body, '\n', -1)",
        call_seats=rf"regexp_extract_all(course, r'\n{layout.CALL}(?=\n|\z)')",
        finishes="sort_array(out_at)",
        fewest_gives="array_min(transform(given, cards -> size(cards)))",
        needed_gives="3" if strict else "2",
    )
    seats = with_columns(
        with_columns(rounds, fault=_REJECT_REASON_SQL),
        seat="explode_outer(if(fault IS NULL, array(0, 1, 2, 3), NULL))",
    )
    return to_parse_result(
        seats,
        seat="seat",
        player="players[seat]",
        gr_cards="sort_array(array_distinct(first_eight[seat]))",
        extra_cards="sort_array(array_except(all_cards[seat], first_eight[seat]))",
        deal_left="gives[seat][0]",
        deal_middle="gives[seat][1]",
        deal_right="gives[seat][2]",
        start_cards="hands[seat]",
        gr_tichu="int(array_contains(grand_seats, string(seat)))",
        out_pos="""float(CASE WHEN out_at[seat] <= end_at THEN array_position(finishes, out_at[seat])
                              WHEN out_at[seat] > end_at THEN if(finishes[1] = end_at, 3.5D, 4D) END)""",
        wish="if(wish_seat = string(seat) AND wish != '', wish, NULL)",
        tichu="int(array_contains(call_seats, string(seat)))",
        score=f"int(regexp_extract(score_line, r'{layout.SCORE_LINE}', 1 + seat % 2))",
        bomb_received="int(contains(bomb_line, concat(' (', seat, ')')))",
        **({} if strict else {"bad_give": "fewest_gives < 3"}),
    )


def _with_plays(rounds: DataFrame) -> DataFrame:
    """Add the offsets where each seat goes out (``out_at``) and a card not in hand is first played (``bad_play_at``)."""
    # For each line starting with the seat's digit, extract the space-prefixed cards, or '' if it is not a play.
    seat_lines_sql = (
        rf"regexp_extract_all(body, r'\n\({seat}(?:{layout.REST_OF_PLAY}(?=\n))?')"
        for seat in SEATS
    )
    rounds = with_columns(rounds, own_lines=f"array({', '.join(seat_lines_sql)})")
    rounds = with_columns(
        rounds,
        laid="transform(own_lines, lines -> array_remove(split(concat_ws('', lines), ' '), ''))",
    )

    def play_offset_sql(n: str) -> str:
        """Build SQL for the byte offset of the play containing the n-th card played by seat ``s``."""
        seat_line_no_sql = rf"size(split(substring_index(concat_ws('\n', own_lines[s]), ' ', {n}), '\n'))"
        return rf"octet_length(substring_index(body, concat('\n(', s), {seat_line_no_sql}))"

    # array_intersect keeps the first occurrence of each held card, in order, so its result diverges from the played
    # cards at the first invalid one.
    first_invalid_cards_sql = """zip_with(laid, hands, (cards, hand) ->
        int(array_position(zip_with(cards, array_intersect(cards, hand), (card, sound) -> card <=> sound), false)))"""
    # Seats left with an empty hand after the exchange go out before the first move, in seat order.
    out_at_sql = f"""CASE WHEN size(hand) = 0 THEN s - 4
                      WHEN size(laid[s]) >= size(hand) THEN {play_offset_sql("size(hand)")}
                      ELSE {_NOT_FOUND_POSITION} END"""
    return with_columns(
        rounds,
        out_at=f"transform(hands, (hand, s) -> {out_at_sql})",
        bad_play_at=f"array_min(transform({first_invalid_cards_sql}, (n, s) -> if(n > 0, {play_offset_sql('n')}, NULL)))",
    )


def _with_valid_body_prefix(rounds: DataFrame) -> DataFrame:
    """Add ``end_at``, ``blank_at`` and ``course``: the body up to the round's end, an invalid play or a blank line."""
    rounds = with_columns(
        rounds,
        # Any three seats include two partners, so the round ends as soon as one team is out.
        end_at="least(greatest(out_at[0], out_at[2]), greatest(out_at[1], out_at[3]))",
        blank_at=r"if(contains(body, '\n\n'), octet_length(substring_index(body, '\n\n', 1)), NULL)",
    )
    return with_columns(
        rounds,
        course="string(substr(binary(body), 1, least(end_at, bad_play_at, blank_at)))",
    )


def _with_wishes(rounds: DataFrame) -> DataFrame:
    """Add the line preceding each wish in ``course`` (``before_wishes``), plus the last ``wish`` and its seat."""
    rounds = with_columns(rounds, pieces=rf"split(course, '\n{layout.WISH_PREFIX}')")
    rounds = with_columns(
        rounds,
        # A segment without a newline is either the text of another wish or the empty string before the first move.
        before_wishes=r"""transform(slice(pieces, 1, size(pieces) - 1),
                                    piece -> if(contains(piece, '\n'), substring_index(piece, '\n', -1), ''))""",
        wish=r"substring_index(element_at(pieces, -1), '\n', 1)",
    )
    return with_columns(
        rounds, wish_seat="substr(try_element_at(before_wishes, -1), 2, 1)"
    )
