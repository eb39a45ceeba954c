"""Helpers for building named columns from SQL strings or ``Column`` objects."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Expression = Column | str


def column(expression: Expression) -> Column:
    """Convert an expression to a ``Column``, parsing strings as SQL."""
    return F.expr(expression) if isinstance(expression, str) else expression


def to_aliased_columns(**expressions: Expression) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select`` and ``agg``."""
    return [
        (
            F.expr(f"{expression} AS `{name}`")
            if isinstance(expression, str)
            else expression.alias(name)
        )
        for name, expression in expressions.items()
    ]


def with_columns(df: DataFrame, **expressions: Expression) -> DataFrame:
    """Add or replace one column per keyword argument."""
    return df.withColumns(
        {name: column(expression) for name, expression in expressions.items()}
    )


def to_sql_literals(values: Iterable[str]) -> str:
    """Format constant strings as comma-separated SQL literals for ``IN (...)`` and ``array(...)``, without escaping."""
    return ", ".join(f"'{value}'" for value in values)


def matching_names_sql(conditions: Mapping[str, str]) -> str:
    """Build SQL for an array of the names whose SQL condition is true."""
    name_exprs = (
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return f"array_compact(array({', '.join(name_exprs)}))"
