"""Reports on how the four special cards are passed in the exchange, and the resulting win rates.

``special_cards_report`` includes duplicate rows in its counts; ``special_card_routes`` counts each complete round once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricktally.functions.cards import SPECIAL_CARDS, card_bit, card_mask
from tricktally.functions.elo import stratum
from tricktally.functions.expressions import (
    with_columns,
    to_aliased_columns,
    to_sql_literals,
)
from tricktally.functions.masks import mask_of
from tricktally.operators.rates import share_of
from tricktally.operators.seats import (
    pivot_by_round,
    pivot_complete_rounds,
    explode_seats,
)
from tricktally.rating.saved import with_rating
from tricktally.schemas import SEAT_KEY

STRATA = ("rated", "high", "low")


def special_cards_report(
    rounds: DataFrame, ratings: DataFrame, whole_round: bool = False
) -> DataFrame:
    """Report how often rated holders pass a special card to an opponent, and the resulting win rate (six rows).

    A win is the highest score in a round with exactly two distinct scores. By default, to match the existing
    report, only the rated holders' scores are compared, so a round in which they are all on the same team has
    no winner. Set ``whole_round`` to compare all seats instead, which gives the true win rates.
    """
    special_sql = to_sql_literals(SPECIAL_CARDS)
    seat_rows = rounds.select(
        *SEAT_KEY,
        "player",
        "score",
        *to_aliased_columns(
            holds=f"arrays_overlap(gr_cards, array({special_sql})) OR arrays_overlap(extra_cards, array({special_sql}))",
            gave=f"deal_left IN ({special_sql}) OR deal_right IN ({special_sql})",
        ),
    )
    pivoted = pivot_by_round(
        with_rating(seat_rows, ratings),
        "score",
        "gave",
        holder_elo="if(holds, elo, NULL)",
    )
    scores_expr = (
        "array_compact(score)"
        if whole_round
        else "filter(score, (points, s) -> holder_elo[s] IS NOT NULL)"
    )
    pivoted = with_columns(
        pivoted,
        winning_score=f"if(size(array_distinct({scores_expr})) = 2, array_max(score), NULL)",
    )
    holders = (
        explode_seats(pivoted)
        .filter("holder_elo[seat] IS NOT NULL")
        .select(
            F.explode(F.array(F.lit("rated"), stratum("holder_elo[seat]"))).alias(
                "stratum"
            ),
            *to_aliased_columns(
                to_opponent="gave[seat]",
                hands="copies[seat]",
                won="score[seat] = winning_score",
            ),
        )
        .filter(f"stratum IN ({to_sql_literals(STRATA)})")
    )
    zero_counts = rounds.sparkSession.sql(
        f"SELECT explode(array({to_sql_literals(STRATA)})) AS stratum"
    ).selectExpr(
        "stratum",
        "explode(array(false, true)) AS to_opponent",
        "0L AS hands",
        "false AS won",
    )
    counts = (
        holders.unionByName(zero_counts)
        .groupBy("stratum", "to_opponent")
        .agg(*to_aliased_columns(hands="sum(hands)", wins="sum(if(won, hands, 0))"))
    )
    counts = with_columns(
        counts,
        share_pct=100 * share_of("hands", "stratum"),
        win_pct="try_divide(100 * wins, hands)",
    )
    return counts.select(
        "stratum", "to_opponent", "hands", "share_pct", "wins", "win_pct"
    )


def special_card_routes(rounds: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate holder and team outcomes by stratum, special card and route (left, middle, right or kept)."""
    dealt_mask = card_mask("gr_cards", "extra_cards")
    pass_bits = {
        f"to_{route}": card_bit(f"deal_{route}")
        for route in ("left", "middle", "right")
    }
    seat_rows = rounds.select(
        *SEAT_KEY,
        "player",
        "score",
        "out_pos",
        *to_aliased_columns(dealt=dealt_mask, **pass_bits),
    )
    seats = explode_seats(
        pivot_complete_rounds(
            with_rating(seat_rows, ratings),
            "score",
            "out_pos",
            "elo",
            "dealt",
            *pass_bits,
        )
    )
    stack_args = ", ".join(f"'{card}', {mask_of([card])}L" for card in SPECIAL_CARDS)
    seat_cards = seats.selectExpr(
        "*", f"stack({len(SPECIAL_CARDS)}, {stack_args}) AS (card, bit)"
    )
    seat_cards = seat_cards.filter("dealt[seat] & bit != 0")
    route_expr = """CASE bit WHEN to_left[seat] THEN 'left' WHEN to_middle[seat] THEN 'middle'
                        WHEN to_right[seat] THEN 'right' ELSE 'kept' END"""
    counts = seat_cards.groupBy(
        *to_aliased_columns(stratum=stratum("elo[seat]"), card="card", route=route_expr)
    ).agg(
        *to_aliased_columns(
            hands="count(*)",
            first_outs="count_if(out_pos[seat] = 1)",
            team_wins="count_if(score[seat] > score[(seat + 1) % 4])",
        )
    )
    return with_columns(counts, team_win_rate="team_wins / hands")
