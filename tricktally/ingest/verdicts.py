"""The result format shared by the round and turn parsers, and helpers to separate accepted and rejected rows.

A *parse result* contains the rows of all valid rounds, plus one row with a null ``seat`` per rejected file or round.
Only rejected rows have a ``reason`` and the raw ``text``. Keeping both in one table lets a job write them in a single
pass, partitioned by ``verdict``, so the logs are parsed once without caching.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tricktally import schemas
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.schemas import ACCEPTED, QUARANTINED

IS_ACCEPTED = "seat IS NOT NULL"

# The highest-priority rejection reasons, as WHEN branches of a CASE expression.
LAYOUT_ERROR_CASES = """WHEN file_fault IS NOT NULL THEN file_fault
                   WHEN body IS NULL THEN 'no_body'
                   WHEN head IS NULL THEN 'bad_head'"""


@dataclass(frozen=True)
class Ingested:
    """The accepted and quarantined rows of a stored parse result. Each DataFrame reads only its own partition."""

    rows: DataFrame
    quarantine: DataFrame

    @classmethod
    def of(cls, stored: DataFrame) -> Ingested:
        """Split a table written from ``prepare_for_write`` output into accepted and quarantined rows."""
        accepted_df, quarantined_df = (
            stored.filter(f"verdict = '{verdict}'").drop("verdict")
            for verdict in (ACCEPTED, QUARANTINED)
        )
        return cls(accepted(accepted_df), get_rejected_rows(quarantined_df))


def get_lineage_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify the source file, game and round of a round-text or parsed row."""
    return df.columns[: df.columns.index("round") + 1]


def to_parse_result(rows: DataFrame, **columns: str) -> DataFrame:
    """Build a parse result from rows that have either a ``seat`` or a ``fault``.

    ``reason`` deliberately depends on ``seat``, which is produced by a generator. This stops Catalyst from pushing a
    caller's filter below the generator, where it would duplicate all the parsing expressions many times.
    """
    rejection_cols = to_aliased_columns(
        reason=f"if({IS_ACCEPTED}, NULL, fault)", text=f"if({IS_ACCEPTED}, NULL, text)"
    )
    return rows.select(
        *get_lineage_columns(rows), *to_aliased_columns(**columns), *rejection_cols
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the rows of all valid rounds."""
    return parsed.filter(IS_ACCEPTED).drop("reason", "text")


def get_rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the rejected files and rounds, with the rejection reason and raw text."""
    return parsed.filter(f"NOT {IS_ACCEPTED}").select(
        *get_lineage_columns(parsed), "reason", "text"
    )


def prepare_for_write(parsed: DataFrame, schema: StructType) -> DataFrame:
    """Validate the accepted rows against ``schema`` and add the ``verdict`` partition column."""
    validated = schemas.enforce_schema(
        parsed.drop("modified_at"), schema, unless="reason IS NOT NULL"
    )
    return with_columns(
        validated, verdict=f"if(reason IS NULL, '{ACCEPTED}', '{QUARANTINED}')"
    )
