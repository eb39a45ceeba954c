"""Win and call rates by hand quality for low-rated and high-rated players.

``full_report`` includes duplicate rows in its counts; ``hand_strength`` deduplicates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions import cards
from tricktally.functions.cards import DOG, card_mask
from tricktally.functions.expressions import (
    with_columns,
    to_aliased_columns,
    to_sql_literals,
)
from tricktally.functions.masks import count_in_mask, holds_any, longest_run, ranks_held
from tricktally.operators.rates import Rate, conditional_rates
from tricktally.operators.seats import deduplicate_seats
from tricktally.rating.saved import aggregate_with_rating
from tricktally.schemas import SEAT_KEY

STRATA = ("low", "high", "all")
HAND_CRITERIA = ("any", "dragon_phoenix", "top8", "top10", "top10_two_kings", "bomb")
# Minimum number of cards from a top-card set for a hand to count as strong.
STRONG_HAND_THRESHOLD = 4

_HAND_COLUMNS = {"first8": "gr_cards", "start": "start_cards"}
_DOG_CONDITIONS = {
    "first8": "dog_first8",
    "first14": "(dog_first8 OR dog_extra)",
    "to_partner": "dog_to_partner",
    "received": "(dog_start AND NOT (dog_first8 OR dog_extra))",
}


def report_rates() -> list[Rate]:
    """Define the report's 32 rates as predicates on hand features. A win means going out first."""

    def build_rate(
        section: str, criterion: str, denominator: str, numerator: str
    ) -> Rate:
        return Rate(
            {"section": section, "hand_test": criterion}, denominator, numerator
        )

    def build_predicate(criterion: str, hand: str) -> str:
        return {"any": "true", "bomb": "bomb"}.get(criterion, f"{hand}_{criterion}")

    win_sections = {
        "grand_wins": ("grand", "first8"),
        "small_wins": ("small", "start"),
        "all_wins": ("true", "first8"),
    }
    call_sections = {
        "grand_calls": ("grand", "first8"),
        "either_calls": ("(grand OR small)", "start"),
    }
    return [
        *(
            build_rate(
                section,
                criterion,
                f"({call_condition} AND {build_predicate(criterion, hand)})",
                "won",
            )
            for section, (call_condition, hand) in win_sections.items()
            for criterion in HAND_CRITERIA
        ),
        # The Dragon-and-Phoenix row of the call sections counts wins, to stay comparable with earlier reports.
        *(
            build_rate(
                section,
                criterion,
                build_predicate(criterion, hand),
                "won" if criterion == "dragon_phoenix" else call_condition,
            )
            for section, (call_condition, hand) in call_sections.items()
            for criterion in HAND_CRITERIA[1:]
        ),
        *(
            build_rate("dog", criterion, f"(grand AND {condition})", "won")
            for criterion, condition in _DOG_CONDITIONS.items()
        ),
    ]


def full_report(rounds: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the 32 win and call rates for low-rated, high-rated and all players in one scan (always 96 rows).

    Each hand is encoded as a bitmask (``pattern``) with one bit per feature. Rates come from the counts per pattern.
    """
    features = _hand_feature_exprs()
    masks = with_columns(
        rounds, **{hand: card_mask(column) for hand, column in _HAND_COLUMNS.items()}
    )
    hands = with_columns(
        masks,
        pattern=" | ".join(
            f"if({expr}, {1 << bit}, 0)" for bit, expr in enumerate(features.values())
        ),
    )
    zero_counts = rounds.sparkSession.sql(
        f"SELECT explode(array({to_sql_literals(STRATA)})), 0, 0L"
    )
    patterns = (
        aggregate_with_rating(hands, ratings, ["pattern"], hands="count(*)")
        .selectExpr("explode(array(stratum, 'all')) AS stratum", "pattern", "hands")
        .filter(f"stratum IN ({to_sql_literals(STRATA)})")
        .union(zero_counts)
        .groupBy("stratum", "pattern")
        .agg(*to_aliased_columns(hands="sum(hands)"))
    )
    patterns = with_columns(
        patterns,
        **{name: f"bit_get(pattern, {bit}) = 1" for bit, name in enumerate(features)},
    )
    return conditional_rates(patterns, report_rates(), by=["stratum"], weight="hands")


def hand_strength(rounds: DataFrame) -> DataFrame:
    """Compute strength metrics for each hand at three stages (first8, dealt, start) using the reports' card sets."""
    masks = deduplicate_seats(
        rounds,
        first8=card_mask("gr_cards"),
        extra=card_mask("extra_cards"),
        start=card_mask("start_cards"),
    )
    stages = masks.selectExpr(
        *SEAT_KEY,
        "stack(3, 'first8', first8, 'dealt', first8 | extra, 'start', start) AS (stage, hand)",
    )
    return with_columns(stages, ranks=ranks_held("hand")).select(
        *SEAT_KEY,
        "stage",
        *to_aliased_columns(
            n_special=count_in_mask("hand", cards.SPECIAL_CARDS),
            n_top8=count_in_mask("hand", cards.TOP8),
            n_top10=count_in_mask("hand", cards.TOP10),
            n_kings=count_in_mask("hand", cards.KINGS),
            dragon_phoenix=f"{count_in_mask('hand', cards.DRAGON_PHOENIX)} = 2",
            longest_run=longest_run("ranks"),
        ),
    )


def _hand_feature_exprs() -> dict[str, str]:
    """Return a SQL predicate per hand feature, for rounds rows that have the ``first8`` and ``start`` masks."""
    features = {
        "won": "out_pos = 1",
        "grand": "gr_tichu = 1",
        "small": "tichu = 1",
        "bomb": "bomb_received = 1",
        # Dog features apply only to Grand callers, so the search short-circuits for all other players.
        "dog_extra": f"gr_tichu = 1 AND array_contains(extra_cards, '{DOG}')",
        "dog_to_partner": f"gr_tichu = 1 AND deal_middle = '{DOG}'",
    }
    for hand in _HAND_COLUMNS:
        top10 = f"{count_in_mask(hand, cards.TOP10)} >= {STRONG_HAND_THRESHOLD}"
        features[f"dog_{hand}"] = f"gr_tichu = 1 AND {holds_any(hand, DOG)}"
        features[f"{hand}_dragon_phoenix"] = (
            f"{count_in_mask(hand, cards.DRAGON_PHOENIX)} = 2"
        )
        features[f"{hand}_top8"] = (
            f"{count_in_mask(hand, cards.TOP8)} >= {STRONG_HAND_THRESHOLD}"
        )
        features[f"{hand}_top10"] = top10
        features[f"{hand}_top10_two_kings"] = (
            f"{top10} AND {count_in_mask(hand, cards.KINGS)} <= 2"
        )
    return features
