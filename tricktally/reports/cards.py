"""Reports on the distribution of dealt cards and on the cards in hands that go out first.

Input rows are not deduplicated, except in ``deal_fairness``, which counts each complete round once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tricktally.functions.cards import DECK, card_array, card_mask
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.operators.seats import SEATS, pivot_complete_rounds

TOP_CARDS = 8
# Number of cards dealt to each seat before and after the Grand call.
STAGE_SIZES = {"first8": 8, "extra": 6}


def top_cards_report(rounds: DataFrame, top_n: int = TOP_CARDS) -> DataFrame:
    """Rank the most frequent cards in hands that went out first: after a Grand call, after a small call and overall."""
    winning_hands = rounds.filter("out_pos = 1").selectExpr(
        """stack(3, 'grand', if(gr_tichu = 1, gr_cards, NULL),
                    'small', if(tichu = 1, start_cards, NULL),
                    'all', start_cards) AS (report, hand)"""
    )
    cards = winning_hands.selectExpr("report", "explode(hand) AS card")
    counts = cards.groupBy("report", "card").agg(
        *to_aliased_columns(occurrences="count(*)")
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("report").orderBy(F.desc("occurrences"), "card")
    )
    return counts.select(
        "report", frequency_rank.alias("place"), "card", "occurrences"
    ).filter(F.col("place") <= top_n)


def card_win_lift(rounds: DataFrame) -> DataFrame:
    """Compare win rates with and without each card, for both the first eight cards and the starting hand."""
    hands = rounds.selectExpr(
        "out_pos", "stack(2, 'first8', gr_cards, 'start', start_cards) AS (stage, hand)"
    )
    # Append a null sentinel card to every hand, so that its counts give the totals per stage.
    cards = hands.selectExpr(
        "out_pos",
        "stage",
        "explode(array_append(array_distinct(hand), string(NULL))) AS card",
    )
    counts = cards.groupBy("stage", "card").agg(
        *to_aliased_columns(hands="count(*)", wins="count_if(out_pos = 1)")
    )
    stage_window = Window.partitionBy("stage")
    counts = with_columns(
        counts,
        all_hands=F.max("hands").over(stage_window),
        all_wins=F.max("wins").over(stage_window),
    )
    rates = with_columns(
        counts.filter("card IS NOT NULL"),
        win_rate="wins / hands",
        win_rate_without="try_divide(all_wins - wins, all_hands - hands)",
    )
    return with_columns(rates, lift="try_divide(win_rate, win_rate_without)").drop(
        "all_hands", "all_wins"
    )


def card_pair_win_rates(rounds: DataFrame) -> DataFrame:
    """Return wins, Grand calls and win rates for each pair of cards among the first eight (28 pairs per hand)."""
    hands = with_columns(rounds, hand="sort_array(array_distinct(gr_cards))")
    pairs = hands.selectExpr(
        "out_pos", "gr_tichu", "hand", "posexplode_outer(hand) AS (place, card_a)"
    ).selectExpr(
        "out_pos",
        "gr_tichu",
        "card_a",
        "explode(slice(hand, place + 2, size(hand))) AS card_b",
    )
    counts = pairs.groupBy("card_a", "card_b").agg(
        *to_aliased_columns(
            hands="count(*)",
            wins="count_if(out_pos = 1)",
            grand_calls="count_if(gr_tichu = 1)",
            grand_wins="count_if(gr_tichu = 1 AND out_pos = 1)",
        )
    )
    return with_columns(
        counts,
        win_rate="wins / hands",
        grand_win_rate="try_divide(grand_wins, grand_calls)",
    )


def deal_fairness(rounds: DataFrame) -> DataFrame:
    """Compute the chi-square statistic (7 degrees of freedom) of each card's distribution over seats and deal stages."""
    deals = pivot_complete_rounds(
        rounds, first8=card_mask("gr_cards"), extra=card_mask("extra_cards")
    )
    cells = {
        f"{stage}_{seat}": (f"{stage}[{seat}]", size)
        for stage, size in STAGE_SIZES.items()
        for seat in SEATS
    }
    counts = (
        deals.select(*STAGE_SIZES, F.posexplode(card_array(DECK)).alias("bit", "card"))
        .groupBy("card")
        .agg(
            *to_aliased_columns(
                **{
                    cell: f"sum(bit_get({mask}, bit))"
                    for cell, (mask, _) in cells.items()
                }
            )
        )
    )
    counts = with_columns(counts, n_dealt=" + ".join(cells)).filter("n_dealt > 0")
    expected_counts = {
        cell: f"(n_dealt * {size} / {len(DECK)})" for cell, (_, size) in cells.items()
    }
    return counts.select(
        "card",
        "n_dealt",
        *to_aliased_columns(
            n_first8=" + ".join(f"first8_{seat}" for seat in SEATS),
            chi_square=" + ".join(
                f"pow({cell} - {expected}, 2) / {expected}"
                for cell, expected in expected_counts.items()
            ),
        ),
    )
