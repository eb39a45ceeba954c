"""Recompute each round's card points from its tricks to detect incorrectly logged scores or plays."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.calls import call_points
from tricktally.functions.cards import DRAGON
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.games.scores import DECK_POINTS, DOUBLE_VICTORY_POINTS
from tricktally.operators.seats import SEATS, pivot_complete_rounds
from tricktally.play.tricks import plays_in_tricks
from tricktally.schemas import ROUND_KEY


def recount_card_points(turns: DataFrame, rounds: DataFrame) -> DataFrame:
    """Compare team 0's ``logged`` and recomputed (``counted``) card points for every round that has turns.

    A trick goes to the seat that played last in it, except that a Dragon trick goes to an opponent. The seat in last
    place gives its tricks to the first seat out, and its remaining cards to the other team. If the log does not record
    who received the Dragon trick, it is credited to the opposing team.

    ``status`` is counted, or double_victory, which scores 200 or 0 regardless of the cards. A round that cannot be
    recomputed is not_archived (a seat is missing from ``rounds``), no_finish (incomplete finishing order) or no_plays.
    """
    tricks = (
        plays_in_tricks(turns, is_dragon=f"cards_played = array('{DRAGON}')")
        .groupBy(*ROUND_KEY, "trick_no")
        .agg(
            *to_aliased_columns(
                points="sum(points)",
                seat="max_by(seat, turn)",
                is_gift="max_by(is_dragon, turn)",
            )
        )
    )

    def points_by_seat_sql(condition: str) -> str:
        return f"array({', '.join(f'sum(if(seat = {seat} AND {condition}, points, 0))' for seat in SEATS)})"

    trick_points = tricks.groupBy(*ROUND_KEY).agg(
        *to_aliased_columns(
            kept=points_by_seat_sql("NOT is_gift"),
            given=points_by_seat_sql("is_gift"),
            unplayed=f"{DECK_POINTS} - sum(points)",
        )
    )
    last_receiver = (
        "max_by(dragon_passed_to, turn) FILTER (WHERE dragon_passed_to IS NOT NULL)"
    )
    played_rounds = turns.groupBy(*ROUND_KEY).agg(
        *to_aliased_columns(receiver=last_receiver)
    )
    round_results = with_columns(
        pivot_complete_rounds(
            rounds, "player", "out_pos", "score", stake=call_points()
        ),
        first="int(array_position(out_pos, 1)) - 1",
        last="int(array_position(out_pos, 4)) - 1",
    )

    # Pairs of SQL expressions: (points, a seat on the team credited with them).
    allocations = [("unplayed", "last + 1")]
    for seat in SEATS:
        allocations.append((f"kept[{seat}]", f"if(last = {seat}, first, {seat})"))
        allocations.append(
            (
                f"given[{seat}]",
                f"if(last % 2 != {seat % 2} AND receiver = player[last], first, {seat + 1})",
            )
        )
    recomputed_points = " + ".join(
        f"if(({owner}) % 2 = 0, {points}, 0)" for points, owner in allocations
    )
    comparison = with_columns(
        played_rounds.join(trick_points, ROUND_KEY, "left").join(
            round_results, ROUND_KEY, "left"
        ),
        status="""CASE WHEN first IS NULL THEN 'not_archived'
                       WHEN first >= 0 AND out_pos[(first + 2) % 4] = 2 THEN 'double_victory'
                       WHEN first < 0 OR last < 0 THEN 'no_finish'
                       WHEN unplayed IS NULL THEN 'no_plays'
                       ELSE 'counted' END""",
    )
    comparison = with_columns(
        comparison,
        logged="bigint(score[0]) - stake[0] - stake[2]",
        counted=f"""CASE status WHEN 'counted' THEN {recomputed_points}
                                WHEN 'double_victory' THEN if(first % 2 = 0, {DOUBLE_VICTORY_POINTS}, 0) END""",
    )
    return comparison.select(
        *ROUND_KEY,
        "status",
        "logged",
        "counted",
        *to_aliased_columns(agrees="logged = counted"),
    )
