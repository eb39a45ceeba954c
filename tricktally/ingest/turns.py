"""Parse round text into one row per play or pass, with the player's hand before the turn.

Each turn depends on the preceding moves, but a window function would shuffle and sort the largest table.
Instead, each round is encoded as an ``outline`` string with one character per move: the seat digit for a play, '-'
for a pass, 'T' for a small call and 'D' for the Dragon gift. Running counts over it give the state before each turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.cards import DRAGON
from tricktally.functions.expressions import with_columns
from tricktally.ingest import layout
from tricktally.ingest.cutting import with_sections
from tricktally.ingest.head import with_deal, with_exchange
from tricktally.ingest.verdicts import (
    LAYOUT_ERROR_CASES,
    to_parse_result,
    get_lineage_columns,
)
from tricktally.operators.seats import SEATS

_UNKNOWN_LINE_PATTERN = (
    rf"\n(?!(?:{'|'.join(layout.MOVES.values())})\n){layout.REST_OF_LINE}\n"
)
_REJECT_REASON_SQL = rf"""CASE {LAYOUT_ERROR_CASES}
    WHEN odd_line = '\n\n' THEN 'blank_line'
    WHEN odd_line != '' THEN 'unknown_line'
    WHEN NOT body RLIKE r'\n\({layout.REST_OF_LINE}\n' THEN 'no_turns' END"""


def parse_turns(round_texts: DataFrame, gift_on_dragon_turn: bool = False) -> DataFrame:
    """Parse round texts into turns. Split the result with ``verdicts.accepted`` and ``verdicts.get_rejected_rows``.

    This is more lenient than the round ingest: cards that were not held are listed in ``corrupt_cards`` and the
    round is kept. The only rejection reasons are no_body, bad_head, blank_line, unknown_line and no_turns.

    As in all stored turn tables, the recipient of the Dragon's trick is recorded on the turn after the Dragon is
    played, so it is lost if the Dragon ends the round. Set ``gift_on_dragon_turn`` to record it on the Dragon's turn.
    """
    rounds = _with_outline(
        _with_plays(with_exchange(with_deal(_with_reject_reason(round_texts))))
    )
    moves = _with_running_counts(rounds).selectExpr(
        "*", "posexplode_outer(if(fault IS NULL, lines, NULL)) AS (place, line)"
    )
    turns = moves.filter("startswith(line, '(') OR fault IS NOT NULL")
    turns = with_columns(
        turns, seat="int(substr(line, 2, 1))", turn="place - others_before[place]"
    )
    turns = with_columns(
        turns, play_no="if(contains(line, ':'), plays_before[seat][place], NULL)"
    )
    return to_parse_result(
        turns,
        turn="turn",
        seat="seat",
        player="substr(substring_index(line, if(play_no IS NULL, ' ', ':'), 1), 4)",
        cards="held[seat][plays_before[seat][place]]",
        corrupt_cards="if(size(not_held[seat][play_no]) > 0, not_held[seat][play_no], NULL)",
        cards_played="plays[seat][play_no]",
        tichu_called="under_call[place]",
        dragon_passed_to=f"if(turn = dragon_turn + {0 if gift_on_dragon_turn else 1}, receiver, NULL)",
    )


def validate_turns(round_texts: DataFrame) -> DataFrame:
    """Return one row per round, with ``reason`` and ``text`` set if ``parse_turns`` would reject it.

    This is much cheaper than a full parse.
    """
    # As in ``to_parse_result``, the generator blocks predicate pushdown, which would duplicate the parsing work.
    rejection_sql = (
        "named_struct('reason', fault, 'text', if(fault IS NULL, NULL, text))"
    )
    return _with_reject_reason(round_texts).selectExpr(
        *get_lineage_columns(round_texts), f"inline(array({rejection_sql}))"
    )


def _with_reject_reason(round_texts: DataFrame) -> DataFrame:
    rounds = with_columns(
        with_sections(round_texts),
        odd_line=f"regexp_extract(body, r'{_UNKNOWN_LINE_PATTERN}', 0)",
    )
    return with_columns(rounds, fault=_REJECT_REASON_SQL)


def _with_plays(rounds: DataFrame) -> DataFrame:
    """Add, by seat and play: the cards played (``plays``), the prior hand (``held``) and invalid cards (``not_held``)."""
    seat_plays_sql = (
        rf"regexp_extract_all(body, r'\n\({seat}{layout.REST_OF_PLAY}(?=\n)')"
        for seat in SEATS
    )
    rounds = with_columns(
        rounds,
        plays=f"transform(array({', '.join(seat_plays_sql)}), own -> transform(own, it -> split(ltrim(it), ' ')))",
    )
    # A card stays in the hand until the first play that contains it.
    played_cards_sql = """transform(plays, own -> named_struct(
        'cards', flatten(own), 'play_nos', flatten(transform(own, (cards, n) -> array_repeat(n, size(cards))))))"""
    rounds = with_columns(
        rounds,
        leaves_at=f"""zip_with(hands, {played_cards_sql}, (hand, laid) -> transform(hand, card ->
            coalesce(get(laid.play_nos, int(array_position(laid.cards, card)) - 1), size(laid.cards))))""",
    )
    rounds = with_columns(
        rounds,
        held="""transform(leaves_at, (leaves, s) ->
            transform(sequence(0, size(plays[s])), n -> filter(hands[s], (card, place) -> leaves[place] >= n)))""",
    )
    all_held_sql = "size(flatten(own)) = size(before[0]) - size(element_at(before, -1))"
    not_held_sql = "filter(cards, (card, place) -> NOT array_contains(hand, card) OR array_position(cards, card) <= place)"
    return with_columns(
        rounds,
        not_held=f"""zip_with(plays, held, (own, before) ->
            if({all_held_sql}, NULL, zip_with(own, before, (cards, hand) -> {not_held_sql})))""",
    )


def _with_outline(rounds: DataFrame) -> DataFrame:
    """Add the move ``lines`` (excluding wishes), their ``outline``, the ``dragon_turn`` and the gift's ``receiver``.

    Uses the last play containing the Dragon and the last gift line. The receiver is null if another play occurs
    between that Dragon and the first gift line, because the Dragon was beaten.
    """
    rounds = with_columns(
        rounds,
        lines=rf"regexp_extract_all(body, r'\n([(TD]{layout.REST_OF_LINE})(?=\n)')",
    )
    # Temporarily mark each play containing the Dragon with a trailing '*'.
    move_code_sql = f"""CASE WHEN NOT contains(line, ':') THEN '-'
                    WHEN NOT startswith(line, '(') THEN substr(line, 1, 1)
                    WHEN contains(line, ' {DRAGON} ') OR endswith(line, ' {DRAGON}') THEN substr(line, 2, 1) || '*'
                    ELSE substr(line, 2, 1) END"""
    rounds = with_columns(
        rounds, starred=f"concat_ws('', transform(lines, line -> {move_code_sql}))"
    )
    rounds = with_columns(
        rounds,
        star_at="octet_length(starred) - octet_length(substring_index(starred, '*', -1))",
    )
    dragon_beaten_sql = (
        "substr(substring_index(starred, 'D', 1), star_at + 1) RLIKE '[0-3]'"
    )
    last_receiver_sql = rf"try_element_at(regexp_extract_all(body, r'\n{layout.DRAGON_GIFT}(?=\n)'), -1)"
    return with_columns(
        rounds,
        outline="replace(starred, '*')",
        dragon_turn="regexp_count(left(starred, star_at), '[-0-3]') - 1",
        receiver=f"if(star_at = 0 OR {dragon_beaten_sql}, NULL, {last_receiver_sql})",
    )


def _with_running_counts(rounds: DataFrame) -> DataFrame:
    """Add arrays indexed by position in the outline.

    ``plays_before`` counts each seat's earlier plays, and ``others_before`` counts earlier moves that are not turns.
    ``under_call`` is 1 from a small call through the next play.
    """

    def count_before_sql(pattern_sql: str) -> str:
        return f"flatten(transform(split(outline, {pattern_sql}), (run, n) -> array_repeat(n, octet_length(run) + 1)))"

    return with_columns(
        rounds,
        plays_before=f"transform(array('0', '1', '2', '3'), digit -> {count_before_sql('digit')})",
        others_before=count_before_sql("'[TD]'"),
        under_call="""flatten(transform(regexp_extract_all(outline, 'T[^0-3]*.?|[^T]+', 0),
                                        run -> array_repeat(int(startswith(run, 'T')), octet_length(run))))""",
    )
