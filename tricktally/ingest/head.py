"""Parse the round header: the seating, the deal and the card exchange.

All expressions operate on one row per round, so they need neither a shuffle nor a Python worker. Four-element arrays
are indexed by seat. A round with a malformed header has no players and no hands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.expressions import with_columns
from tricktally.ingest import layout

# 1-based line numbers in the header.
_FIRST_EIGHT_AT = 1
_ALL_CARDS_AT = 6
_GRAND_CALLS_AT = 10


def with_deal(rounds: DataFrame) -> DataFrame:
    """Add ``players``, ``first_eight``, ``all_cards``, ``gives``, ``grand_seats`` and ``bomb_line``.

    Card lists are kept as logged and may contain duplicates. A seat's dealt cards are the union of its two lists.
    """

    def per_seat_sql(first_line: str | int, value_sql: str) -> str:
        return f"transform(slice(head, {first_line}, 4), line -> {value_sql})"

    cards_sql = "split(rtrim(substr(line, instr(line, ' ') + 1)), ' ')"
    words_sql = "split(line, ' ')"
    return with_columns(
        with_columns(
            rounds,
            gives_at=f"int(array_position(head, '{layout.GIVES_MARKER.strip()}'))",
        ),
        players=per_seat_sql(
            _FIRST_EIGHT_AT, "substr(substring_index(line, ' ', 1), 4)"
        ),
        first_eight=per_seat_sql(_FIRST_EIGHT_AT, cards_sql),
        all_cards=per_seat_sql(_ALL_CARDS_AT, cards_sql),
        gives=f"transform({per_seat_sql('gives_at + 1', words_sql)}, words -> array(words[3], words[6], words[9]))",
        grand_seats=f"""transform(slice(head, {_GRAND_CALLS_AT}, gives_at - {_GRAND_CALLS_AT}),
                                  line -> regexp_extract(line, '[0-9]', 0))""",
        bomb_line="head[gives_at + 4]",
    )


def with_exchange(rounds: DataFrame) -> DataFrame:
    """Add ``given`` (the gives that took effect) and the sorted post-exchange ``hands``. Call after ``with_deal``.

    Gives are applied in seat order, so a seat may pass on a card it just received from a lower seat. Giving a card
    that is not held cancels that give and the seat's remaining ones.
    """

    def received_cards_sql(gives_sql: str) -> str:
        """Build SQL for the card that seat ``s`` receives from each seat in ``gives_sql``, or null if there is none."""
        return f"transform({gives_sql}, (three, giver) -> get(three, pmod(s - giver, 4) - 1))"

    is_held_sql = f"""transform(gives[s], (card, place) -> array_position(gives[s], card) > place
                      AND (array_contains(all_cards[s], card)
                           OR array_contains(first_eight[s], card)
                           OR array_contains({received_cards_sql("earlier")}, card) IS TRUE))"""
    valid_gives_sql = f"slice(gives[s], 1, int(array_position(array_append({is_held_sql}, false), false)) - 1)"
    rounds = with_columns(
        rounds,
        given=f"""aggregate(array(0, 1, 2, 3), CAST(array() AS array<array<string>>),
                            (earlier, s) -> array_append(earlier, {valid_gives_sql}))""",
    )
    # A seat keeps a card that it gives away and then receives from a higher seat. The appended null removes the
    # null entries left by missing gives.
    removed_cards_sql = f"array_append(array_except(given[s], slice({received_cards_sql('given')}, s + 1, 4)), NULL)"
    hand_sql = f"sort_array(array_except(concat(cards, first_eight[s], {received_cards_sql('given')}), {removed_cards_sql}))"
    return with_columns(rounds, hands=f"transform(all_cards, (cards, s) -> {hand_sql})")
