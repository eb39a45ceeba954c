"""Team scores per round and per game. Rounds are deduplicated, and only those with all four seats are used."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.calls import call_points
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.operators.seats import pivot_complete_rounds
from tricktally.operators.sequences import Sequences
from tricktally.schemas import ROUND_KEY

# Scoring rules: the total that ends a game, the points for a double victory, and the total points in the deck.
# A team's card points range from taking only the Phoenix to taking every card except the Phoenix.
GAME_TARGET = 1000
DOUBLE_VICTORY_POINTS = 200
DECK_POINTS = 100
MIN_CARD_POINTS = -25
MAX_CARD_POINTS = 125


def game_totals(rounds: DataFrame) -> DataFrame:
    """Aggregate each game by team rather than by player, so games with a substituted player still have a result."""
    seats = pivot_complete_rounds(rounds, "score", "player").selectExpr(
        "game_id",
        "score[0] AS score_0",
        "score[1] AS score_1",
        "posexplode(player) AS (seat, player)",
    )
    totals = seats.groupBy("game_id").agg(
        *to_aliased_columns(
            n_rounds="count_if(seat = 0)",
            n_players="count(DISTINCT player)",
            total_0="sum(if(seat = 0, score_0, 0))",
            total_1="sum(if(seat = 1, score_1, 0))",
            rounds_won_0="count_if(seat = 0 AND score_0 > score_1)",
            rounds_won_1="count_if(seat = 1 AND score_1 > score_0)",
        )
    )
    return with_columns(
        totals,
        leading_team=_leading_team_sql("total_0", "total_1"),
        finished=f"greatest(total_0, total_1) >= {GAME_TARGET} AND total_0 != total_1",
    )


def score_progression(rounds: DataFrame) -> DataFrame:
    """Return each round's winner, the running totals, and whether the leading team changed."""
    games = Sequences.numbered(rounds, ["game_id"], "round")
    prior_totals = games.scan(
        pivot_complete_rounds(rounds, "score"),
        sums={"before_0": "score[0]", "before_1": "score[1]"},
    )
    totals = prior_totals.select(
        *ROUND_KEY,
        *to_aliased_columns(
            round_winner=_leading_team_sql("score[0]", "score[1]"),
            total_0="before_0 + score[0]",
            total_1="before_1 + score[1]",
        ),
    )
    leader_sql = _leading_team_sql("total_0", "total_1")
    with_last_leader = games.scan(totals, latest={"last_leader": leader_sql})
    return with_columns(
        with_last_leader, lead_changed=f"coalesce({leader_sql} != last_leader, false)"
    ).drop("last_leader")


def round_score_breakdown(rounds: DataFrame) -> DataFrame:
    """Break down each team's round score into call points and card points, and flag whether they are consistent."""
    seats = pivot_complete_rounds(rounds, "score", "out_pos", stake=call_points())
    teams = with_columns(
        seats,
        teams="""transform(array(0, 1), team -> named_struct(
            'team', team,
            'score', score[team],
            'call_points', stake[team] + stake[team + 2],
            'card_points', score[team] - stake[team] - stake[team + 2],
            'double_victory', least(out_pos[team], out_pos[team + 2]) = 1
                              AND greatest(out_pos[team], out_pos[team + 2]) = 2))""",
    )
    is_consistent_sql = f"""if(exists(teams, t -> t.double_victory),
        forall(teams, t -> NOT t.double_victory
                           OR (t.card_points = {DOUBLE_VICTORY_POINTS} AND teams[1 - t.team].card_points = 0)),
        teams[0].card_points % 5 = 0
        AND teams[0].card_points BETWEEN {MIN_CARD_POINTS} AND {MAX_CARD_POINTS}
        AND teams[1].card_points = {DECK_POINTS} - teams[0].card_points)"""
    return teams.selectExpr(
        *ROUND_KEY, "inline_outer(teams)", f"{is_consistent_sql} AS consistent"
    )


def _leading_team_sql(team_0: str, team_1: str) -> str:
    """Build a SQL expression for the team with the higher value, or null on a tie."""
    return f"CASE WHEN {team_0} > {team_1} THEN 0 WHEN {team_0} < {team_1} THEN 1 END"
