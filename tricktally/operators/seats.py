"""Pivot the four seats of a round into one row, in a single shuffle that also deduplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricktally.functions.expressions import Expression, to_aliased_columns
from tricktally.operators.sequences import Sequences
from tricktally.schemas import ROUND_KEY, SEAT_KEY, TURN_KEY

SEATS = range(4)


def deduplicate_seats(
    rounds: DataFrame, *kept: str, **derived: Expression
) -> DataFrame:
    """Return one row per game, round and seat with only the given columns. Duplicates are combined map-side."""
    return rounds.select(*SEAT_KEY, *kept, *to_aliased_columns(**derived)).distinct()


def deduplicate_turns(
    turns: DataFrame, *kept: str, along: Sequences | None = None, **derived: Expression
) -> DataFrame:
    """Return one row per game, round and turn with only the given columns. Duplicates are combined map-side.

    If a ``Sequences.scan`` follows, pass its sequences as ``along`` to deduplicate in that scan's shuffle instead.
    """
    projected_df = turns.select(*TURN_KEY, *kept, *to_aliased_columns(**derived))
    return projected_df.distinct() if along is None else along.distinct(projected_df)


def pivot_by_round(rounds: DataFrame, *kept: str, **derived: Expression) -> DataFrame:
    """Return one row per round, with each given column as an array indexed by seat. Missing seats are null.

    ``copies`` holds the row count of each seat. Use numeric and boolean columns to keep this a hash aggregation.
    """

    def build_seat_array_sql(template: str) -> str:
        return f"array({', '.join(template.format(seat=seat) for seat in SEATS)})"

    array_exprs = {
        name: build_seat_array_sql(f"max(if(seat = {{seat}}, {name}, NULL))")
        for name in [*kept, *derived]
    }
    return (
        rounds.select(*SEAT_KEY, *kept, *to_aliased_columns(**derived))
        .groupBy(*ROUND_KEY)
        .agg(
            *to_aliased_columns(
                copies=build_seat_array_sql("count_if(seat = {seat})"), **array_exprs
            )
        )
    )


def pivot_complete_rounds(
    rounds: DataFrame, *kept: str, **derived: Expression
) -> DataFrame:
    """Apply ``pivot_by_round`` and keep only the rounds that have all four seats."""
    return (
        pivot_by_round(rounds, *kept, **derived)
        .filter("array_min(copies) > 0")
        .drop("copies")
    )


def explode_seats(pivoted_df: DataFrame) -> DataFrame:
    """Explode each round into rows for ``seat`` 0 to 3, so that ``score[seat]`` can be compared with other seats."""
    return pivoted_df.withColumn("seat", F.expr("explode(array(0, 1, 2, 3))"))
