"""SQL expression builders for hands encoded as bitmasks, where bit n represents card n of ``DECK``.

Each suit occupies 13 bits in rank order, so runs and same-rank sets are detected with bit shifts. Expressions are
returned as SQL strings, for use as columns or inside larger expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from tricktally.functions.cards import DECK, RANKS, SHORTEST_STRAIGHT, SUITS
from tricktally.functions.expressions import to_sql_literals

ALL_RANKS = (1 << len(RANKS)) - 1


def mask_of(cards: Iterable[str]) -> int:
    """Return the bitmask of a constant set of cards."""
    return sum(1 << DECK.index(card) for card in set(cards))


def set_number(mask: str, *array_cols: str) -> str:
    """Build a numeric key for the set of card codes in the array columns, given their mask.

    The key is the mask itself if all codes are in the deck, or a negative 63-bit hash if any are unknown.
    """
    codes = f"concat({', '.join(array_cols)})"
    return f"""if(bit_count({mask}) = {" + ".join(f"size({cards_col})" for cards_col in array_cols)}
                  OR size(array_except({codes}, array({to_sql_literals(DECK)}))) = 0,
                  {mask}, xxhash64(to_json(sort_array(array_distinct({codes})))) | shiftleft(1L, 63))"""


def card_set_key(mask: str, *array_cols: str) -> str:
    """Build a collision-free key for a set of card codes: a struct of the mask and the sorted unknown codes."""
    codes = f"concat({', '.join(array_cols)})"
    unknown_codes = f"sort_array(array_except({codes}, array({to_sql_literals(DECK)})))"
    return f"named_struct('mask', {mask}, 'foreign', if(bit_count({mask}) = size({codes}), array(), {unknown_codes}))"


def count_in_mask(mask: str, cards: Iterable[str]) -> str:
    """Count how many of ``cards`` a mask contains."""
    return f"bit_count({mask} & {mask_of(cards)}L)"


def holds_any(mask: str, *cards: str) -> str:
    """Check whether a mask contains any of ``cards``."""
    return f"({mask} & {mask_of(cards)}L != 0)"


def ranks_held(mask: str, min_count: int = 1) -> str:
    """Return a 13-bit mask of the ranks present in at least ``min_count`` suits. Bit 0 represents rank 2."""
    a, b, c, d = (
        f"shiftright({mask}, {suit_index * len(RANKS)})"
        for suit_index in range(len(SUITS))
    )
    sql_by_min_count = {
        1: f"{a} | {b} | {c} | {d}",
        2: f"({a} & {b}) | ({c} & {d}) | (({a} | {b}) & ({c} | {d}))",
        3: f"({a} & {b} & ({c} | {d})) | ({c} & {d} & ({a} | {b}))",
        4: f"{a} & {b} & {c} & {d}",
    }
    return f"(({sql_by_min_count[min_count]}) & {ALL_RANKS})"


def rank_masks(mask: str, prefix: str) -> dict[str, str]:
    """Return ``ranks_held`` for minimum counts 1 to 4, keyed ``prefix``_1 to ``prefix``_4."""
    return {
        f"{prefix}_{min_count}": ranks_held(mask, min_count)
        for min_count in (1, 2, 3, 4)
    }


def straight_starts(bits: str) -> str:
    """Return a mask of the bits that start a run long enough for a straight."""
    return f"({' & '.join(f'shiftright({bits}, {offset})' for offset in range(SHORTEST_STRAIGHT))})"


def holds_bomb(mask: str) -> str:
    """Check whether a mask contains four of a kind or five consecutive ranks of one suit."""
    valid_start_cards = (
        suit + rank for suit in SUITS for rank in RANKS[: 1 - SHORTEST_STRAIGHT]
    )
    return f"({ranks_held(mask, 4)} != 0 OR {holds_any(straight_starts(mask), *valid_start_cards)})"


def longest_run(rank_mask: str) -> str:
    """Return the length of the longest run of consecutive ranks in a ``ranks_held`` column.

    Adding a bit clears the run of set bits starting at that position through carry propagation.
    """
    return f"greatest({', '.join(f'bit_count({rank_mask} & ~({rank_mask} + {1 << n}))' for n in range(len(RANKS)))})"
