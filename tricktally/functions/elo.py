"""Elo constants and expressions, and the rating strata used in reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tricktally.functions.expressions import Expression, column

# Rating of a new player, update factor, and the rating gap at which the odds are ten to one.
INITIAL_ELO = 1500.0
K_FACTOR = 32
ELO_SCALE = 400.0
# Minimum number of games before a player's rating is published.
MIN_GAMES = 10
# Inclusive thresholds for the low and high strata.
LOW_ELO = 1437
HIGH_ELO = 1574


def expected_score(rating: Expression, opponent_rating: Expression) -> Column:
    """Return the Elo expected score of a team with ``rating`` against a team with ``opponent_rating``."""
    return 1 / (1 + F.pow(10.0, (column(opponent_rating) - column(rating)) / ELO_SCALE))


def winners_score(draw_col: str = "draw") -> Column:
    """Return the actual score of the team listed as winners: 0.5 for a draw, otherwise 1."""
    return F.expr(f"if({draw_col} = 1, 0.5D, 1D)")


def stratum(
    elo_col: str = "elo",
    low_threshold: float = LOW_ELO,
    high_threshold: float = HIGH_ELO,
) -> Column:
    """Bucket a rating column into 'low', 'middle' or 'high', with 'unrated' for nulls."""
    return F.expr(f"""CASE WHEN {elo_col} IS NULL THEN 'unrated'
                 WHEN {elo_col} <= {low_threshold} THEN 'low'
                 WHEN {elo_col} >= {high_threshold} THEN 'high'
                 ELSE 'middle' END""")
