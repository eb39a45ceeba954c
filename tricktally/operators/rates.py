"""Compute multiple conditional rates in a single pass over the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tricktally.functions.expressions import with_columns, to_aliased_columns


@dataclass(frozen=True)
class Rate:
    """The share of rows matching ``among`` that also match ``counted``. Both are SQL predicates."""

    labels: Mapping[str, str]
    among: str
    counted: str


def conditional_rates(
    df: DataFrame, rates: Sequence[Rate], by: Sequence[str] = (), weight: str = "1"
) -> DataFrame:
    """Return the labels, ``total``, ``matched`` and percentage ``rate`` for each ``by`` group and rate.

    ``rate`` is null when ``total`` is 0. Each row is exploded once per rate, so pre-aggregate identical rows and pass
    their count as ``weight``.
    """

    def to_struct_sql(rate: Rate) -> str:
        labels = ", ".join(
            f"'{name}', '{value}'" for name, value in rate.labels.items()
        )
        return f"named_struct({labels}, '_among', {rate.among}, '_counted', {rate.counted})"

    exploded_df = df.selectExpr(
        *by,
        f"{weight} AS _weight",
        f"inline(array({', '.join(map(to_struct_sql, rates))}))",
    )
    counts_df = exploded_df.groupBy(*by, *rates[0].labels).agg(
        *to_aliased_columns(
            total="sum(if(_among, _weight, 0))",
            matched="sum(if(_among AND _counted, _weight, 0))",
        )
    )
    return with_columns(counts_df, rate="try_divide(100 * matched, total)")


def share_of(count_col: str, *partition_cols: str) -> Column:
    """Return ``count_col`` as a fraction of its window partition's total. Intended for small, aggregated reports."""
    return F.try_divide(
        count_col, F.sum(count_col).over(Window.partitionBy(*partition_cols))
    )
