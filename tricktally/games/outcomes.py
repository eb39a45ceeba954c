"""Game outcomes derived from round scores. Input rows are not deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tricktally.functions.expressions import with_columns, to_aliased_columns


def game_outcomes(rounds: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return sorted ``winners`` and ``losers`` and a ``draw`` flag, grouped by ``game_id`` and the ``per`` columns.

    Scores are summed per seat and player. Games with more than two distinct totals, usually due to a substitution,
    are excluded. In a draw, the even seats are listed as winners. A team with no players is null.
    """
    game_key = ["game_id", *per]
    totals = rounds.groupBy(*game_key, "seat", "player").agg(
        *to_aliased_columns(total="sum(score)")
    )
    game_window = Window.partitionBy(*game_key)
    totals = with_columns(
        totals,
        best=F.max("total").over(game_window),
        worst=F.min("total").over(game_window),
    )
    totals = with_columns(
        totals, has_outcome=F.expr("every(total IN (best, worst))").over(game_window)
    )
    # Filter to games with an outcome before collecting names, to avoid a huge array for a game with many substitutions.
    decided_games = (
        totals.filter("has_outcome")
        .groupBy(*game_key, "best", "worst")
        .agg(
            *to_aliased_columns(
                draw="int(best = worst)",
                members="collect_list(struct(seat, player, total))",
            )
        )
    )

    def build_team_sql(total_col: str, seat_parity: int) -> str:
        members = f"filter(members, m -> if(draw = 1, m.seat % 2 = {seat_parity}, m.total = {total_col}))"
        return f"nullif(sort_array({members}.player), array())"

    return decided_games.select(
        "game_id",
        *to_aliased_columns(
            winners=build_team_sql("best", 0), losers=build_team_sql("worst", 1)
        ),
        "draw",
        *per,
    )


def diff_outcomes(old_outcomes: DataFrame, new_outcomes: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two outcome snapshots, with the new values."""
    before = old_outcomes.selectExpr(
        "game_id", "struct(winners, losers, draw) AS before"
    )
    after = new_outcomes.selectExpr("game_id", "struct(winners, losers, draw) AS after")
    return (
        before.join(after, "game_id", "full")
        .filter("NOT before <=> after")
        .selectExpr(
            "game_id",
            "CASE WHEN before IS NULL THEN 'insert' WHEN after IS NULL THEN 'delete' ELSE 'update' END AS change_type",
            "after.*",
        )
    )
