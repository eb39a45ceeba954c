"""Reports on call frequency and payoff. Input is deduplicated and limited to rounds that have all four seats."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.calls import call_type
from tricktally.functions.cards import TOP10, count_cards
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.operators.rates import share_of
from tricktally.operators.seats import pivot_complete_rounds, explode_seats
from tricktally.operators.sequences import Sequences

# A seat's score minus the opponents' score, evaluated on the output of ``explode_seats``.
MARGIN = "bigint(score[seat]) - score[(seat + 1) % 4]"
LEAD_BAND = 100
MAX_LEAD = 500


def call_payoff(rounds: DataFrame) -> DataFrame:
    """Return wins and the mean and median margin, by call type and number of top cards among the first eight."""
    seats = explode_seats(
        pivot_complete_rounds(
            rounds,
            "score",
            "out_pos",
            "gr_tichu",
            "tichu",
            top=count_cards("gr_cards", TOP10),
        )
    )
    margin_histogram = seats.groupBy(
        *to_aliased_columns(
            n_top10="top[seat]",
            call_type=call_type("gr_tichu[seat]", "tichu[seat]"),
            margin=MARGIN,
        )
    ).agg(*to_aliased_columns(hands="count(*)", wins="count_if(out_pos[seat] = 1)"))
    # Compute the exact median from the margin histogram, which has only a few hundred bins.
    return margin_histogram.groupBy("n_top10", "call_type").agg(
        *to_aliased_columns(
            hands="sum(hands)",
            wins="sum(wins)",
            mean_margin="sum(margin * hands) / sum(hands)",
            median_margin="percentile(margin, 0.5, hands)",
        )
    )


def calls_by_score_gap(rounds: DataFrame) -> DataFrame:
    """Count calls, wins and comebacks, bucketed by the lead of the player's team before the round."""
    game_sequences = Sequences.numbered(rounds, ["game_id"], "round")
    complete_rounds = pivot_complete_rounds(
        rounds, "score", "out_pos", "gr_tichu", "tichu"
    )
    complete_rounds = with_columns(complete_rounds, swing="bigint(score[0]) - score[1]")
    complete_rounds = game_sequences.backwards().scan(
        game_sequences.scan(complete_rounds, sums={"before": "swing"}),
        sums={"after": "swing"},
    )
    seats = with_columns(explode_seats(complete_rounds), sign="if(seat % 2 = 0, 1, -1)")
    lead_band = f"int(greatest(-{MAX_LEAD}, least({MAX_LEAD}, floor(sign * before / {LEAD_BAND}) * {LEAD_BAND})))"
    counts = seats.groupBy(
        *to_aliased_columns(
            lead_band=lead_band, call_type=call_type("gr_tichu[seat]", "tichu[seat]")
        )
    ).agg(
        *to_aliased_columns(
            hands="count(*)",
            wins="count_if(out_pos[seat] = 1)",
            ended_ahead="count_if(sign * (before + swing + after) > 0)",
        )
    )
    counts = with_columns(counts, share=share_of("hands", "lead_band"))
    return counts.select(
        "lead_band", "call_type", "hands", "share", "wins", "ended_ahead"
    )
