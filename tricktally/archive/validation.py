"""Validation rules for the round archive.

Cards are compared as bitmasks. String comparison is only used for the rare array with more elements than its mask
has set bits, caused by a duplicate or unknown card code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricktally.functions.cards import DECK, LIST_SIZES, RANKS, card_bit, card_mask
from tricktally.functions.expressions import (
    with_columns,
    to_aliased_columns,
    matching_names_sql,
    to_sql_literals,
)
from tricktally.schemas import ROUND_KEY

_GIVE_COLUMNS = ("deal_left", "deal_middle", "deal_right")

# Violation conditions evaluated on a single row.
ROW_RULES = {
    "card_count": " OR ".join(
        f"size(if(is_plain, {cards_col}, array_distinct({cards_col}))) != {size}"
        for cards_col, size in LIST_SIZES.items()
    ),
    "unknown_card": f"""NOT is_plain AND exists(concat(gr_cards, extra_cards, start_cards, gives),
                                                card -> card NOT IN ({to_sql_literals(DECK)}))""",
    "both_calls": "gr_tichu = 1 AND tichu = 1",
    "odd_wish": f"wish NOT IN ({to_sql_literals(RANKS)})",
    "empty_name": "player = ''",
}

_RECEIVER_INDEX = "pmod(receiver.seat - giver.seat, 4) - 1"

# Violation conditions evaluated on a round's distinct rows (seats) or its row count including duplicates (n_rows).
ROUND_RULES = {
    "missing_seat": "size(seats) < 4",
    "repeated_row": "n_rows > size(seats)",
    "shared_name": "size(array_distinct(seats.player)) < size(seats)",
    "lost_give": f"""exists(seats, giver -> exists(seats, receiver -> receiver.seat != giver.seat
                        AND giver.give_bits[{_RECEIVER_INDEX}] & receiver.seen_bits = 0
                        AND array_contains(receiver.seen, giver.gives[{_RECEIVER_INDEX}]) IS NOT TRUE))""",
}


def broken_rules(rounds: DataFrame) -> DataFrame:
    """Return one row per invalid round, with a sorted array of the ``rules`` it violates."""
    masks = {f"{cards_col}_mask": card_mask(cards_col) for cards_col in LIST_SIZES}
    df = with_columns(rounds, give_bits=F.array(*map(card_bit, _GIVE_COLUMNS)), **masks)
    mask_size_checks = (
        f"bit_count({cards_col}_mask) = size({cards_col})" for cards_col in LIST_SIZES
    )
    df = with_columns(
        df, is_plain=" AND ".join([*mask_size_checks, "array_min(give_bits) > 0"])
    )
    df = with_columns(
        df, gives=f"if(is_plain, NULL, array({', '.join(_GIVE_COLUMNS)}))"
    )
    df = with_columns(
        df,
        seen="concat(gives, start_cards)",
        seen_bits="start_cards_mask | give_bits[0] | give_bits[1] | give_bits[2]",
        broken=matching_names_sql(ROW_RULES),
    )
    # Rows for the same seat are exact duplicates, so the collected set never exceeds four elements.
    seats_sql = (
        "collect_set(struct(seat, player, gives, give_bits, seen, seen_bits, broken))"
    )
    by_round = df.groupBy(*ROUND_KEY).agg(
        *to_aliased_columns(n_rows="count(*)", seats=seats_sql)
    )
    violations_sql = f"sort_array(array_union(flatten(seats.broken), {matching_names_sql(ROUND_RULES)}))"
    return by_round.select(
        *ROUND_KEY, *to_aliased_columns(rules=violations_sql)
    ).filter("size(rules) > 0")
