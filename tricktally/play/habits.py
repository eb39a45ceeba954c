"""Statistics on opening leads, card timing, pass rates and Dragon gifts. Duplicate turns are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.calls import call_type
from tricktally.functions.cards import DRAGON, MAHJONG
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.operators.rates import share_of
from tricktally.operators.seats import SEATS, deduplicate_seats, deduplicate_turns
from tricktally.play.tricks import turn_sequences
from tricktally.rating.saved import aggregate_with_rating
from tricktally.schemas import ROUND_KEY, SEAT_KEY


def opening_leads(turns: DataFrame, rounds: DataFrame) -> DataFrame:
    """Aggregate the opener's results by call type, size of the first play and whether it includes the Mahjong."""
    openings = (
        turns.filter("cards_played IS NOT NULL")
        .groupBy(*ROUND_KEY)
        .agg(
            *to_aliased_columns(
                seat="min_by(seat, turn)",
                n_cards="min_by(size(cards_played), turn)",
                with_mahjong=f"min_by(array_contains(cards_played, '{MAHJONG}'), turn)",
            )
        )
    )
    return (
        openings.join(
            deduplicate_seats(rounds, "out_pos", call_type=call_type()), SEAT_KEY
        )
        .groupBy("call_type", "n_cards", "with_mahjong")
        .agg(
            *to_aliased_columns(
                openings="count(*)",
                wins="count_if(out_pos = 1)",
                mean_out_pos="avg(out_pos)",
            )
        )
    )


def card_timing(turns: DataFrame) -> DataFrame:
    """Compute how early each card is played, how often as a single, and how often it is never played."""
    holdings = (
        turns.groupBy(*SEAT_KEY)
        .agg(*to_aliased_columns(hand="min_by(cards, turn)"))
        .selectExpr(*SEAT_KEY, "explode(array_distinct(hand)) AS card")
    )
    first_plays = (
        turns.selectExpr(
            *SEAT_KEY,
            "turn",
            "size(cards) AS hand_size",
            "size(cards_played) AS n_cards",
            "explode(cards_played) AS card",
        )
        .groupBy(*SEAT_KEY, "card")
        .agg(
            *to_aliased_columns(
                turn="min(turn)",
                hand_size="min_by(hand_size, turn)",
                n_cards="min_by(n_cards, turn)",
            )
        )
    )
    return (
        holdings.join(first_plays, [*SEAT_KEY, "card"], "left")
        .groupBy("card")
        .agg(
            *to_aliased_columns(
                holdings="count(*)",
                played="count(turn)",
                played_alone="count_if(n_cards = 1)",
                stuck_rate="count_if(turn IS NULL) / count(*)",
                mean_turn="avg(turn)",
                mean_hand_size="avg(hand_size)",
            )
        )
    )


def pass_rates_in_play(turns: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute pass rates by rating stratum, who made the last play, and hand size."""
    turn_features = deduplicate_turns(
        turns,
        "seat",
        "player",
        hand_size="size(cards)",
        is_play="cards_played IS NOT NULL",
    )
    turns_with_last_play = with_columns(
        turn_sequences(turns).scan(
            turn_features, latest={"last_seat": "if(is_play, seat, NULL)"}
        ),
        last_play_by="""CASE WHEN last_seat IS NULL THEN 'none' WHEN last_seat = seat THEN 'self'
                             WHEN last_seat % 2 = seat % 2 THEN 'partner' ELSE 'opponent' END""",
    )
    group_cols = ["last_play_by", "hand_size"]
    counts = (
        aggregate_with_rating(
            turns_with_last_play,
            ratings,
            group_cols,
            n_turns="count(*)",
            passes="count_if(NOT is_play)",
        )
        .groupBy("stratum", *group_cols)
        .agg(*to_aliased_columns(n_turns="sum(n_turns)", passes="sum(passes)"))
    )
    return with_columns(counts, pass_rate="passes / n_turns")


def dragon_gifts(turns: DataFrame) -> DataFrame:
    """Count Dragon tricks by receiving opponent and how their hand size compares with the other opponent's."""
    turn_features = deduplicate_turns(
        turns,
        "seat",
        "dragon_passed_to",
        hand_size="size(cards)",
        is_dragon=f"array_contains(cards_played, '{DRAGON}')",
    )
    hand_size_exprs = {
        f"next_size_{seat}": f"if(seat = {seat}, hand_size, NULL)" for seat in SEATS
    }
    turns_with_next = (
        turn_sequences(turns)
        .backwards()
        .scan(
            turn_features,
            latest={"next": "struct(turn, dragon_passed_to)", **hand_size_exprs},
        )
    )
    gifts = turns_with_next.filter("is_dragon AND next.turn - 1 = turn").select(
        *ROUND_KEY,
        *to_aliased_columns(
            player="next.dragon_passed_to",
            left_seat="(seat + 1) % 4",
            right_seat="(seat + 3) % 4",
            sizes=f"array({', '.join(f'coalesce({size_col}, 0)' for size_col in hand_size_exprs)})",
        ),
    )
    seats_by_player = turns.groupBy(*ROUND_KEY, "player").agg(
        *to_aliased_columns(seat_bits="bit_or(shiftleft(1, seat))")
    )
    gifts_with_side = with_columns(
        gifts.join(seats_by_player, [*ROUND_KEY, "player"]),
        side="""CASE WHEN bit_get(seat_bits, left_seat) = 1 THEN 'left'
                     WHEN bit_get(seat_bits, right_seat) = 1 THEN 'right' END""",
    ).filter("side IS NOT NULL")
    receiver_holds = """CASE WHEN sizes[left_seat] = sizes[right_seat] THEN 'equal'
                             WHEN (sizes[left_seat] > sizes[right_seat]) = (side = 'left') THEN 'more'
                             ELSE 'fewer' END"""
    counts = gifts_with_side.groupBy(
        "side", *to_aliased_columns(receiver_holds=receiver_holds)
    ).agg(*to_aliased_columns(gifts="count(*)"))
    return with_columns(counts, share=share_of("gifts"))
