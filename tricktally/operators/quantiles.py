"""Split a numeric column into quantile ranges with approximately equal row counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keeps the list of bounds small enough to be a literal in the query plan; past this cap, the ranges get larger instead.
_MAX_RANGES = 10_000
_QUANTILE_STEPS_PER_RANGE = 10


def compute_upper_bounds(df: DataFrame, column: str, n_ranges: int) -> list[float]:
    """Return the ascending upper bounds of at most ``n_ranges`` ranges. The last bound is the column's maximum."""
    n_ranges = min(n_ranges, _MAX_RANGES)
    probabilities = [(i + 1) / n_ranges for i in range(n_ranges)]
    return sorted(
        set(
            df.approxQuantile(
                column, probabilities, 1 / (_QUANTILE_STEPS_PER_RANGE * n_ranges)
            )
        )
    )


def range_index(value_sql: str, bounds: Sequence[float]) -> Column:
    """Return a value's range index: the number of sorted ``bounds`` below it, found by binary search."""
    if not bounds:
        return F.lit(0)
    bounds_sql = ", ".join(f"{bound!r}D" for bound in bounds)
    strides_sql = ", ".join(
        str(1 << power) for power in reversed(range(len(bounds).bit_length()))
    )
    return F.expr(
        f"""aggregate(array({strides_sql}), 0,
                      (_n, _stride) -> if(get(array({bounds_sql}), _n + _stride - 1) < {value_sql}, _n + _stride, _n))"""
    )
