"""Compute the minimum number of plays needed to empty each hand, using vectorized dynamic programming.

A hand is a vector of card counts per value, Mahjong first, with the Phoenix already assigned to a value. Values are
processed in ascending order. The DP state tracks the open runs (straights and steps) and the number of triples minus
the number of pairs. Triples and pairs cost half a play each, since one of each forms a full house; any left unmatched
cost another half play at the end. The work is bounded for hands of any size.

A run cannot cross a missing value, so the positions of the contiguous *segments* between gaps do not matter. After
forced singles are removed, hands with the same segments share a canonical *pattern*, whose solution is cached.
Fourteen-card hands produce only tens of thousands of distinct patterns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tricktally.functions.cards import SHORTEST_STRAIGHT

# Sentinel count for four of a kind that includes the Phoenix, which is not a bomb.
FOUR_WITH_PHOENIX = 6

_CARD_COUNTS = np.array([0, 1, 2, 3, 4, 5, 4])
_MIN_STEPS_LENGTH = 2
# A triple and a pair of the same value are not a full house. This matters only if there is no other triple or pair.
_HAS_SET, _HAS_FIVE = 1, 2
# Useful ways to play the cards not used in a run, indexed by card count: (half plays, triples minus pairs, flags).
_LEFTOVERS = [
    [(0, 0, 0)],
    [(2, 0, 0)],
    [(1, -1, _HAS_SET)],
    [(1, 1, _HAS_SET)],
    [(2, -2, _HAS_SET), (2, 0, 0)],
    [(2, 0, _HAS_FIVE)],
]
_HANDS_PER_BATCH = 1_000
# The pattern cache is cleared when it exceeds this size, which only happens with oversized hands.
_MOST_PATTERNS = 100_000


class MinPlaysSolver:
    """DP solver with a pattern cache and a transition table indexed by open-run state and next card count."""

    def __init__(self) -> None:
        states = [((), ())]
        transitions = []
        transition_counts = []
        state_ids = {states[0]: 0}
        for state in states:
            for count_code in range(len(_CARD_COUNTS)):
                options = list(_moves(*state, count_code))
                for next_state, *effects in options:
                    if state_ids.setdefault(next_state, len(states)) == len(states):
                        states.append(next_state)
                    transitions.append((state_ids[next_state], *effects))
                transition_counts.append(len(options))
        self._moves = np.array(transitions).T
        self._counts = np.array(transition_counts)
        self._ends = np.cumsum(transition_counts)
        self._needs = np.array(
            [
                [sum(needed > n for needed in sum(state, ())) for state in states]
                for n in range(4)
            ]
        )
        self._solved: dict[int, int] = {}

    def fewest_plays(self, hands: np.ndarray) -> np.ndarray:
        """Return the minimum number of plays for each row of card counts."""
        singles = _forced_singles(hands)
        reduced_hands = hands * ~singles
        patterns, first_idx, inverse_idx = np.unique(
            _encode_patterns(reduced_hands), return_index=True, return_inverse=True
        )
        if len(self._solved) > _MOST_PATTERNS:
            self._solved.clear()
        uncached_idx = np.flatnonzero(
            [pattern not in self._solved for pattern in patterns.tolist()]
        )
        for start in range(0, len(uncached_idx), _HANDS_PER_BATCH):
            batch = uncached_idx[start : start + _HANDS_PER_BATCH]
            self._solved.update(
                zip(
                    patterns[batch].tolist(),
                    self._solve(reduced_hands[first_idx[batch]]).tolist(),
                )
            )
        min_plays = np.array(
            [self._solved[pattern] for pattern in patterns.tolist()], np.int64
        )
        return min_plays[inverse_idx] + singles.sum(axis=1)

    def _solve(self, hands: np.ndarray) -> np.ndarray:
        padded_counts = np.pad(_CARD_COUNTS[hands], [(0, 0), (0, len(self._needs))]).T
        hand_idx = np.arange(len(hands))
        state, half_plays, surplus, flags = np.zeros((4, len(hands)), np.int64)
        for value in range(hands.shape[1]):
            table_idx = state * len(_CARD_COUNTS) + hands[hand_idx, value]
            transition_counts = self._counts[table_idx]
            parent = np.repeat(np.arange(len(hand_idx)), transition_counts)
            transition = (
                np.arange(len(parent))
                + (self._ends[table_idx] - np.cumsum(transition_counts))[parent]
            )
            for required, available in zip(self._needs, padded_counts[value + 1 :]):
                is_feasible = (
                    required[self._moves[0, transition]] <= available[hand_idx[parent]]
                )
                parent = parent[is_feasible]
                transition = transition[is_feasible]
            state, cost, surplus_delta, new_flags = self._moves[:, transition]
            hand_idx, half_plays, surplus, flags = (
                hand_idx[parent],
                half_plays[parent] + cost,
                surplus[parent] + surplus_delta,
                flags[parent] | new_flags,
            )
            # Keep only the lowest-cost candidate for each (hand, state, surplus, flags) key.
            dp_key = (
                (hand_idx * self._needs.shape[1] + state) * 128 + surplus
            ) * 4 + flags
            order = np.argsort(dp_key * 256 + half_plays)
            best = order[np.diff(dp_key[order], prepend=-1 << 20) != 0]
            hand_idx, state, half_plays, surplus, flags = (
                column[best] for column in (hand_idx, state, half_plays, surplus, flags)
            )
        min_plays = _CARD_COUNTS[hands].sum(axis=1)
        np.minimum.at(
            min_plays,
            hand_idx,
            (half_plays + np.abs(surplus)) // 2 + (flags == _HAS_FIVE),
        )
        return min_plays


def _forced_singles(hands: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that a hand holds exactly once and cannot use in a straight."""
    is_held = np.ascontiguousarray(hands.T > 0)
    padding = SHORTEST_STRAIGHT - 1
    straight_starts = sliding_window_view(is_held, SHORTEST_STRAIGHT, axis=0).all(
        axis=2
    )
    in_straight = sliding_window_view(
        np.pad(straight_starts, [(padding, padding), (0, 0)]), SHORTEST_STRAIGHT, axis=0
    ).any(axis=2)
    return (hands == 1) & ~in_straight.T


def _encode_patterns(hands: np.ndarray) -> np.ndarray:
    """Encode each hand as an integer of its sorted, zero-terminated segments: 0, 3, 2, 0, 0, 4 becomes 40320."""
    n_hands, n_values = hands.shape
    # At most one of two adjacent values can end a segment, so they share an array slot.
    segments = np.zeros((n_values // 2 + 1, n_hands), np.int64)
    segment = np.zeros(n_hands, np.int64)
    for value, counts in enumerate(np.pad(hands.T, [(0, 1), (0, 0)])):
        segments[value // 2] += segment * (counts == 0)
        segment = (segment * 10 + counts) * (counts > 0)
    segments.sort(axis=0)
    powers, pattern = 10 ** np.arange(n_values + 1), 0
    for segment in segments:
        n_digits = np.searchsorted(powers, segment, side="right")
        pattern = (pattern * powers[n_digits] + segment) * 10
    return pattern


def _moves(straights: tuple, steps: tuple, count_code: int) -> Iterator[tuple]:
    """Yield the transitions for one value's cards. Each open run is stored as the number of values it still needs."""

    def extend_runs(runs: tuple, n_runs: int, min_length: int) -> tuple:
        """Extend existing runs first, since extending a complete run is never worse than starting a new one."""
        values_needed = [*runs[:n_runs], *[min_length] * (n_runs - len(runs))]
        return tuple(
            sorted((max(needed - 1, 0) for needed in values_needed), reverse=True)
        )

    n_cards = int(_CARD_COUNTS[count_code])
    for n_straights, n_steps in product(
        *(range(np.count_nonzero(runs), n_cards + 1) for runs in (straights, steps))
    ):
        if (n_remaining := n_cards - n_straights - 2 * n_steps) >= 0:
            next_state = extend_runs(
                straights, n_straights, SHORTEST_STRAIGHT
            ), extend_runs(steps, n_steps, _MIN_STEPS_LENGTH)
            n_new_runs = max(n_straights - len(straights), 0) + max(
                n_steps - len(steps), 0
            )
            for half_plays, surplus, flags in _LEFTOVERS[n_remaining][
                : 1 if count_code == FOUR_WITH_PHOENIX else None
            ]:
                yield next_state, 2 * n_new_runs + half_plays, surplus, flags
