"""Statistical column expressions."""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

Z_95 = 1.96
# The probability of a larger Poisson(1) value is below double precision.
_MAX_POISSON_DRAW = 17


def wilson_interval(
    successes: str, trials: str, z: float = Z_95
) -> tuple[Column, Column]:
    """Return the Wilson score interval, with bounds of exactly 0 for no successes and exactly 1 for no failures."""
    centre = f"({successes} + {z * z / 2}D)"
    margin = f"{z}D * sqrt({successes} * (1 - {successes} / {trials}) + {z * z / 4}D)"
    denominator = f"({trials} + {z * z}D)"
    return (
        F.expr(f"if({successes} = 0, 0D, ({centre} - {margin}) / {denominator})"),
        F.expr(
            f"if({successes} = {trials}, 1D, ({centre} + {margin}) / {denominator})"
        ),
    )


def hoeffding_surprisal(successes: str, expected: str, trials: str) -> Column:
    """Return the negative log of Hoeffding's bound on P(X >= ``successes``), or 0 if ``successes <= expected``."""
    failures = f"({trials} - {successes})"
    failure_term = (
        f"if({failures} > 0, {failures} * ln({failures} / ({trials} - {expected})), 0)"
    )
    return F.expr(
        f"if({successes} > {expected}, {successes} * ln({successes} / {expected}) + {failure_term}, 0)"
    )


def deterministic_uniform(*key_cols: str, seed: int) -> Column:
    """Hash the seed and key columns to a pseudo-random value in [0, 1) that is stable across task retries."""
    return F.expr(
        f"shiftrightunsigned(xxhash64({seed}, {', '.join(key_cols)}), 11) / {float(1 << 53)}D"
    )


def poisson_draw(uniform_col: str) -> Column:
    """Convert a column of uniform values to Poisson(1) draws by inverse transform sampling."""
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(_MAX_POISSON_DRAW))
    branches = " ".join(
        f"WHEN {uniform_col} < {threshold!r}D THEN {k}"
        for k, threshold in enumerate(cdf)
    )
    return F.expr(f"CASE {branches} ELSE {_MAX_POISSON_DRAW} END")
