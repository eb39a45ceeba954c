"""Brute-force combination classifier that tries every Phoenix value, used to validate the bitwise implementation."""

from __future__ import annotations

from collections import Counter

from tricktally.functions.cards import DECK, RANKS

VALUES = {card: RANKS.index(card[1:]) + 2 for card in DECK[:52]} | {
    "Hu": 0,
    "Ma": 1,
    "Dr": 16,
}


def possible_combinations(cards: list[str]) -> set[tuple[str, int | None]]:
    """Return every (combination type, value) pair that the cards can be declared as."""
    if len(set(cards)) < len(cards) or not set(cards) <= set(DECK):
        return set()
    if len(cards) == 1:
        return {("single", VALUES.get(cards[0]))}
    if {"Hu", "Dr"} & set(cards):
        return set()
    fixed_values = [VALUES[card] for card in cards if card != "Ph"]
    if "Ph" in cards:
        return {
            combo
            for value in range(2, 15)
            for combo in _classify_values([*fixed_values, value])
            if combo[0] != "bomb"
        }
    is_flush = len({card[0] for card in cards}) == 1
    return {
        ("bomb" if is_flush else kind, value)
        for kind, value in _classify_values(fixed_values)
    }


def _classify_values(values: list[int]) -> set[tuple[str, int]]:
    counts = Counter(values)
    group_sizes = sorted(counts.values())
    kind_by_sizes = {(2,): "pair", (3,): "triple", (4,): "bomb", (2, 3): "full_house"}
    if tuple(group_sizes) in kind_by_sizes:
        return {(kind_by_sizes[tuple(group_sizes)], counts.most_common(1)[0][0])}
    if max(values) - min(values) + 1 != len(counts):
        return set()
    if set(group_sizes) == {1} and len(values) >= 5:
        return {("straight", max(values))}
    return {("steps", max(values))} if set(group_sizes) == {2} else set()


def always_beats(cards: list[str], table_cards: list[str]) -> bool:
    """Return whether ``cards`` can beat every interpretation of ``table_cards``. Neither may be a lone Phoenix."""
    table_kind, table_value = max(possible_combinations(table_cards))
    return any(
        (kind == "bomb" and (table_kind != "bomb" or len(cards) > len(table_cards)))
        or (
            kind == table_kind
            and len(cards) == len(table_cards)
            and value > table_value
        )
        for kind, value in possible_combinations(cards)
    )
