"""Readers for datasets with legacy schemas, which use hyphenated column names and integer or string game ids."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tricktally import schemas
from tricktally.functions.expressions import with_columns
from tricktally.sources.tables import read_dataset

# Maps the round table's legacy column names to their current names, in stored column order.
ROUND_COLUMN_RENAMES = {
    "game-id": "game_id",
    "round": "round",
    "player-id": "seat",
    "player": "player",
    "gr-tichu-cards": "gr_cards",
    "extra-cards": "extra_cards",
    "deal-left": "deal_left",
    "deal-middle": "deal_middle",
    "deal-right": "deal_right",
    "start-cards": "start_cards",
    "gr-tichu": "gr_tichu",
    "out": "out_pos",
    "wish": "wish",
    "tichu": "tichu",
    "score": "score",
    "bomb-received": "bomb_received",
}


def read_rounds(spark: SparkSession, path: str) -> DataFrame:
    """Read a round dataset with the current or a legacy schema and normalise its column names.

    The variant is detected from the stored schema: integer game ids are cast to bigint and string ids are preserved.
    Raises ``SchemaError`` if the dataset matches no supported schema.
    """
    rounds_df = _read_renamed(spark, path)
    has_string_ids = ("game_id", "string") in rounds_df.dtypes
    return _select_schema_columns(
        rounds_df, schemas.TEXT_ID_ROUNDS if has_string_ids else schemas.ROUNDS, path
    )


def union_rounds(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Union several round datasets, casting game ids to string."""
    return reduce(
        DataFrame.union,
        (
            with_columns(read_rounds(spark, path), game_id="string(game_id)")
            for path in paths
        ),
    )


def union_turns(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Union several turn datasets into one DataFrame matching ``schemas.TURNS``."""
    datasets = (
        _select_schema_columns(_read_renamed(spark, path), schemas.TURNS, path)
        for path in paths
    )
    return reduce(DataFrame.union, datasets)


def union_games(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Union outcome-only datasets as ``schemas.GAMES``. Each becomes a split, numbered from 1 in input order."""
    datasets = ((_read_renamed(spark, path).drop("split_no"), path) for path in paths)
    return reduce(
        DataFrame.union,
        (
            as_games(df, split_no, path)
            for split_no, (df, path) in enumerate(datasets, 1)
        ),
    )


def as_games(df: DataFrame, split_no: int, path: str) -> DataFrame:
    """Conform games or outcomes to ``schemas.GAMES``, adding ``split_no`` and a null ``played_at`` if missing."""
    defaults = {
        "split_no": F.lit(split_no),
        "played_at": F.lit(None).cast(schemas.TIME),
    }
    missing_columns = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return _select_schema_columns(df.withColumns(missing_columns), schemas.GAMES, path)


def normalise_legacy_columns(df: DataFrame) -> DataFrame:
    """Rename legacy columns to their current names and widen int game ids to bigint."""
    renamed_df = df.toDF(
        *(ROUND_COLUMN_RENAMES.get(name, name.replace("-", "_")) for name in df.columns)
    )
    return (
        with_columns(renamed_df, game_id="bigint(game_id)")
        if ("game_id", "int") in renamed_df.dtypes
        else renamed_df
    )


def _read_renamed(spark: SparkSession, path: str) -> DataFrame:
    return normalise_legacy_columns(read_dataset(spark, path))


def _select_schema_columns(df: DataFrame, schema: StructType, path: str) -> DataFrame:
    try:
        schemas.check_columns(df, schema)
    except schemas.SchemaError as error:
        raise schemas.SchemaError(f"{path}: {error}") from None
    return df.select(*schema.names)
