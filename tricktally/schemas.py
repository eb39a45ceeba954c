"""Table schema definitions and schema validation."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a dataset has a missing column, a type mismatch or a null in a required column."""


def build_schema(
    columns: dict[str, DataType], optional: Collection[str] = ()
) -> StructType:
    """Build a schema in which only the ``optional`` columns are nullable."""
    return StructType(
        [StructField(name, dtype, name in optional) for name, dtype in columns.items()]
    )


ROUND_KEY = ["game_id", "round"]
SEAT_KEY = ["game_id", "round", "seat"]
TURN_KEY = ["game_id", "round", "turn"]

_ROUND_COLUMNS = {
    "game_id": LONG,
    "round": INT,
    "seat": INT,
    "player": TEXT,
    "gr_cards": TEXT_ARRAY,
    "extra_cards": TEXT_ARRAY,
    "deal_left": TEXT,
    "deal_middle": TEXT,
    "deal_right": TEXT,
    "start_cards": TEXT_ARRAY,
    "gr_tichu": INT,
    "out_pos": FLOAT,
    "wish": TEXT,
    "tichu": INT,
    "score": INT,
    "bomb_received": INT,
}
ROUNDS = build_schema(_ROUND_COLUMNS, optional=["wish"])
TEXT_ID_ROUNDS = build_schema({**_ROUND_COLUMNS, "game_id": TEXT}, optional=["wish"])
RERUN_ROUNDS = build_schema({**_ROUND_COLUMNS, "run_no": INT}, optional=["wish"])

TURNS = build_schema(
    {
        "game_id": LONG,
        "round": INT,
        "turn": INT,
        "seat": INT,
        "player": TEXT,
        "cards": TEXT_ARRAY,
        "corrupt_cards": TEXT_ARRAY,
        "cards_played": TEXT_ARRAY,
        "tichu_called": INT,
        "dragon_passed_to": TEXT,
    },
    optional=["corrupt_cards", "cards_played", "tichu_called", "dragon_passed_to"],
)

_OUTCOME_COLUMNS = {
    "game_id": LONG,
    "winners": TEXT_ARRAY,
    "losers": TEXT_ARRAY,
    "draw": INT,
}
OUTCOMES = build_schema(_OUTCOME_COLUMNS, optional=["winners", "losers"])
GAMES = build_schema(
    {**_OUTCOME_COLUMNS, "split_no": INT, "played_at": TIME},
    optional=["winners", "losers", "played_at"],
)

GAME_LOGS = build_schema(
    {"file_path": TEXT, "split_no": INT, "modified_at": TIME, "log_text": TEXT}
)
LOG_BUNDLES = build_schema({"file_path": TEXT, "modified_at": TIME, "log_text": TEXT})
# File listing: unescaped URI, size in bytes and last modification time.
MANIFEST = build_schema({"file_path": TEXT, "size": LONG, "modified_at": TIME})
# Values of the ``verdict`` partition column in the ingest output.
ACCEPTED, QUARANTINED = "accepted", "quarantined"
QUARANTINE = build_schema(
    {"file_path": TEXT, "round": INT, "reason": TEXT, "text": TEXT}
)

RATINGS = build_schema({"player_id": TEXT, "elo": DOUBLE})
PLAYER_GAMES = build_schema(
    {"player_id": TEXT, "games_played": LONG}, optional=["player_id", "games_played"]
)

TABLES = {
    "game_logs": GAME_LOGS,
    "match_logs": GAME_LOGS,
    "log_bundles": LOG_BUNDLES,
    "rounds": ROUNDS,
    "rerun_rounds": RERUN_ROUNDS,
    "turns": TURNS,
    "games": GAMES,
    "ratings": RATINGS,
    "player_games": PLAYER_GAMES,
}


def check_columns(df: DataFrame, schema: StructType) -> None:
    """Raise ``SchemaError`` if a declared column is missing or has the wrong type. Names are case-insensitive."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError("; ".join(errors))


def check_required(df: DataFrame, schema: StructType) -> None:
    """Raise ``SchemaError`` if a required column contains a null. On Parquet, this uses the null-count statistics."""
    required = [field.name for field in schema if not field.nullable]
    invalid_row = (
        df.select(*required)
        .filter(" OR ".join(f"`{name}` IS NULL" for name in required))
        .first()
    )
    if invalid_row is not None:
        null_columns = (name for name in required if invalid_row[name] is None)
        raise SchemaError(
            "; ".join(f"required column {name} holds a null" for name in null_columns)
        )


def enforce_schema(
    df: DataFrame, schema: StructType, unless: str = "false"
) -> DataFrame:
    """Validate column names and types eagerly, and add checks that fail the job on a null in a required column.

    Nullability is lost in a Parquet round trip, so the null checks are embedded in the plan and need no extra scan.
    Rows matching the SQL condition ``unless`` are exempt from them.
    """

    def assert_not_null(name: str) -> Column:
        return F.expr(
            f"coalesce(`{name}`, if({unless}, NULL, raise_error('required column {name} holds a null')))"
        )

    check_columns(df, schema)
    return df.withColumns(
        {
            field.name: assert_not_null(field.name)
            for field in schema
            if not field.nullable
        }
    )
