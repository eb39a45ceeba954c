"""Predict the probability of going out first, both before the Grand call and mid-round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricktally.functions.cards import HAND_SIZE, TOP6, card_mask, count_cards
from tricktally.functions.expressions import with_columns
from tricktally.functions.masks import count_in_mask
from tricktally.learning.classifier import (
    HOLDOUT_FILTER,
    TRAINING_FILTER,
    fit_logistic,
    with_features,
)
from tricktally.operators.seats import SEATS, deduplicate_seats, deduplicate_turns
from tricktally.play.tricks import turn_sequences
from tricktally.schemas import SEAT_KEY, TURN_KEY
from tricktally.sources.scratch import checkpoint

# Offsets of the other seats relative to the current player.
_OTHER_SEAT_OFFSETS = (1, 2, 3)


def learn_grand_call_advice(rounds: DataFrame) -> DataFrame:
    """Predict ``p_win`` for each holdout hand using only its first eight cards."""
    hands = with_features(
        checkpoint(
            deduplicate_seats(
                rounds, won="int(out_pos = 1)", hand=card_mask("gr_cards")
            )
        )
    )
    p_win = fit_logistic(hands.filter(TRAINING_FILTER), "won")
    return hands.filter(HOLDOUT_FILTER).select(*SEAT_KEY, "won", p_win.alias("p_win"))


def learn_midgame_winner(turns: DataFrame, rounds: DataFrame) -> DataFrame:
    """Predict ``p_win`` for the current player at each holdout turn, from the state they can observe before moving."""
    labels = deduplicate_seats(rounds, won="int(out_pos = 1)")
    states = checkpoint(_build_observable_states(turns).join(labels, SEAT_KEY))
    states = with_columns(states, top_held=count_in_mask("hand", TOP6))
    features = {
        "hand_size": "hand_size",
        "log_hand_size": "log1p(hand_size)",
        "log_nearest": "log1p(nearest)",
        **{
            f"log_left_{offset}": f"log1p(left_{offset})"
            for offset in _OTHER_SEAT_OFFSETS
        },
        "top_share": "top_held / (1 + hand_size)",
        "top_unseen": f"{len(TOP6)} - top_held - top_gone",
        "played_last": "last_seat = seat",
        "just_called": "tichu_called",
        "turn": "log1p(turn)",
    }
    states = with_features(states, **features)
    # The win probability is 0 once another seat is out, so train only on the turns before that.
    p_win_undecided = fit_logistic(
        states.filter(f"{TRAINING_FILTER} AND nearest > 0"), "won"
    )
    p_win = F.when(F.col("nearest") > 0, p_win_undecided).otherwise(0.0)
    return states.filter(HOLDOUT_FILTER).select(*TURN_KEY, "won", p_win.alias("p_win"))


def _build_observable_states(turns: DataFrame) -> DataFrame:
    """Return each turn's hand plus state from earlier turns: other hand sizes, top cards played and last seat to play."""
    unique_turns = deduplicate_turns(
        turns,
        "seat",
        "tichu_called",
        hand=card_mask("cards"),
        hand_size="size(cards)",
        n_played="coalesce(array_size(cards_played), 0)",
        top_played=count_cards("cards_played", TOP6),
    )
    hand_sizes = {
        f"size_{seat}": f"if(seat = {seat}, greatest(hand_size - n_played, 0), NULL)"
        for seat in SEATS
    }
    turns_with_history = turn_sequences(turns).scan(
        unique_turns,
        sums={"top_gone": "top_played"},
        latest={"last_seat": "if(n_played > 0, seat, NULL)", **hand_sizes},
    )
    sizes_by_seat = f"array({', '.join(hand_sizes)})"
    cards_left = {
        f"left_{offset}": f"coalesce({sizes_by_seat}[(seat + {offset}) % 4], {HAND_SIZE})"
        for offset in _OTHER_SEAT_OFFSETS
    }
    states = with_columns(
        with_columns(turns_with_history, **cards_left),
        nearest=f"least({', '.join(cards_left)})",
    )
    return states.drop("n_played", "top_played", *hand_sizes)
