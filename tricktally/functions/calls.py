"""Column expressions for Grand and small Tichu calls, in which a player bets on going out first."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points won or lost on a call.
GRAND_STAKE = 200
SMALL_STAKE = 100


def call_type(grand_col: str = "gr_tichu", small_col: str = "tichu") -> Column:
    """Map the two flag columns to 'grand', 'small' or 'none'. A Grand call takes precedence over a small call."""
    return F.expr(
        f"CASE WHEN {grand_col} = 1 THEN 'grand' WHEN {small_col} = 1 THEN 'small' ELSE 'none' END"
    )


def call_points() -> Column:
    """Return the points the team won or lost on the call in a row of the rounds table."""
    stake = f"CASE WHEN gr_tichu = 1 THEN {GRAND_STAKE} WHEN tichu = 1 THEN {SMALL_STAKE} ELSE 0 END"
    return F.expr(f"{stake} * if(out_pos = 1, 1, -1)")
