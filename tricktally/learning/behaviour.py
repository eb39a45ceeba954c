"""Models of player decisions before the first trick: the small Tichu call and the card given to the partner."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tricktally.functions.cards import CARD_VALUES, card_mask, card_value
from tricktally.functions.elo import ELO_SCALE, INITIAL_ELO
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.functions.masks import mask_of
from tricktally.learning.classifier import (
    HOLDOUT_FILTER,
    TRAINING_FILTER,
    fit_logistic,
    with_features,
)
from tricktally.operators.lookup import lookup_computed
from tricktally.operators.seats import deduplicate_seats
from tricktally.rating.saved import with_rating
from tricktally.schemas import ROUND_KEY, SEAT_KEY
from tricktally.sources.scratch import checkpoint_with_metrics

# Smoothing strength: at this sample size, the observed rate and the prior have equal weight.
PRIOR_WEIGHT = 20
# Giving a jack or higher counts as generous.
GENEROUS_GIVE_THRESHOLD = CARD_VALUES["BB"]


def learn_call_behaviour(rounds: DataFrame, ratings: DataFrame) -> DataFrame:
    """Predict ``p_call`` for each holdout hand without a Grand call, using hand, table and player features."""
    seats = deduplicate_seats(
        rounds,
        "player",
        "gr_tichu",
        "bomb_received",
        called="tichu",
        hand=card_mask("start_cards"),
    )
    hands = _with_smoothed_player_rate(
        with_rating(_with_grand_calls(seats).filter("gr_tichu = 0"), ratings), "called"
    )
    hands = with_features(
        hands,
        **{name: name for name in ("bomb_received", "partner_grand", "opponent_grand")},
        rating=f"(elo - {INITIAL_ELO}D) / {ELO_SCALE}D",
        boldness="ln(habit / (1 - habit))",
    )
    p_call = fit_logistic(hands.filter(TRAINING_FILTER), "called")
    return hands.filter(HOLDOUT_FILTER).select(
        *SEAT_KEY, "called", p_call.alias("p_call")
    )


def learn_partner_give(rounds: DataFrame) -> DataFrame:
    """Predict the card given to the partner for each holdout hand.

    Each deck card in the hand is a candidate. Its features are the context (Grand calls, the player's generosity), its
    value and its rank within the hand. The model is the give rate per feature combination, so fitting takes one
    aggregation. All features have a small, fixed cardinality, which bounds the model at 20,000 rows.
    """
    seats = deduplicate_seats(
        rounds,
        "player",
        "gr_tichu",
        actual_card="deal_middle",
        hand=card_mask("gr_cards", "extra_cards"),
        any_code="coalesce(get(gr_cards, 0), get(extra_cards, 0))",
    )
    is_generous = F.coalesce(
        card_value("actual_card") >= GENEROUS_GIVE_THRESHOLD, F.lit(False)
    ).cast("int")
    hands = _with_smoothed_player_rate(
        with_columns(_with_grand_calls(seats), generous=is_generous), "generous"
    )
    coarse_keys = ["gr_tichu", "partner_grand", "generosity", "value"]
    fine_keys = [*coarse_keys, "is_alone", "higher", "lower"]

    counts = _explode_candidate_cards(hands.filter(TRAINING_FILTER)).groupBy(*fine_keys)
    counts = counts.agg(
        *to_aliased_columns(cases="count(*)", given="count_if(card = actual_card)")
    )
    coarse_window = Window.partitionBy(*coarse_keys)
    counts = with_columns(
        counts,
        usual=F.sum("given").over(coarse_window)
        / (F.sum("cases").over(coarse_window) + 1),
    )
    model = counts.select(
        *fine_keys,
        *to_aliased_columns(
            chance=f"(given + {PRIOR_WEIGHT} * usual) / (cases + {PRIOR_WEIGHT})"
        ),
    )

    return (
        _explode_candidate_cards(hands.filter(HOLDOUT_FILTER))
        .join(F.broadcast(model), fine_keys, "left")
        .groupBy(*SEAT_KEY, "actual_card")
        .agg(
            *to_aliased_columns(
                predicted_card="min_by(card, struct(-coalesce(chance, 0), card))"
            )
        )
    )


def _explode_candidate_cards(hands: DataFrame) -> DataFrame:
    """Explode each hand into one row per deck card. A hand with none gets one row with a fallback code, or null."""

    def count_cards_sql(compare: Callable[[int, int], bool], max_count: int) -> str:
        """Return SQL counting held cards that satisfy ``compare`` against the candidate's value, capped at ``max_count``."""
        masks = (
            mask_of(
                card
                for card, other_value in CARD_VALUES.items()
                if compare(other_value, value)
            )
            for value in range(max(CARD_VALUES.values()) + 1)
        )
        return f"least(bit_count(hand & get(array({', '.join(f'{mask}L' for mask in masks)}), value)), {max_count})"

    candidates = [
        *((f"'{card}'", value, mask_of([card])) for card, value in CARD_VALUES.items()),
        ("NULL", -1, 0),
    ]
    structs = (
        f"named_struct('card', {card}, 'value', {value}, 'bit', {bit}L)"
        for card, value, bit in candidates
    )
    cards = hands.selectExpr("*", f"inline(array({', '.join(structs)}))")
    return with_columns(
        cards.filter("hand & bit != 0 OR hand = bit"),
        card="coalesce(card, any_code)",
        generosity="int(habit > 0.42) + int(habit > 0.58)",
        is_alone=f"{count_cards_sql(operator.eq, 2)} = 1",
        higher=count_cards_sql(operator.gt, 3),
        lower=count_cards_sql(operator.lt, 5),
    )


def _with_grand_calls(seats: DataFrame) -> DataFrame:
    """Add flags for Grand calls by the partner and by either opponent. ``seats`` must be deduplicated."""
    caller_mask = F.expr("bit_or(shiftleft(gr_tichu, seat))").over(
        Window.partitionBy(*ROUND_KEY)
    )
    return with_columns(
        with_columns(seats, callers=caller_mask),
        partner_grand="bit_get(callers, (seat + 2) % 4) = 1",
        opponent_grand="bit_get(callers, (seat + 1) % 4) = 1 OR bit_get(callers, (seat + 3) % 4) = 1",
    ).drop("callers")


def _with_smoothed_player_rate(hands: DataFrame, flag_col: str) -> DataFrame:
    """Add ``habit``: the player's training-set rate of the binary ``flag_col``, smoothed towards the global mean.

    Training rows use a leave-one-out rate to avoid target leakage.
    """
    hands, metrics = checkpoint_with_metrics(
        hands,
        cases=f"count_if({TRAINING_FILTER})",
        hits=f"count_if({TRAINING_FILTER} AND {flag_col} = 1)",
    )
    prior_rate = (metrics["hits"] + 1) / (metrics["cases"] + 2)
    player_counts = (
        hands.filter(TRAINING_FILTER)
        .groupBy("player")
        .agg(*to_aliased_columns(_cases="count(*)", _hits=f"sum({flag_col})"))
    )
    rate_sql = f"""(coalesce(_hits, 0) - if({TRAINING_FILTER}, {flag_col}, 0) + {PRIOR_WEIGHT * prior_rate!r}D)
                / (coalesce(_cases, 0) - int({TRAINING_FILTER}) + {PRIOR_WEIGHT})"""
    return with_columns(
        lookup_computed(hands, player_counts, "player"), habit=rate_sql
    ).drop("_cases", "_hits")
