"""Player statistics queries over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricktally.players import collusion, pools, records
from tricktally.sources.tables import load


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each player's activity, calls, finishing positions and points."""
    return records.player_profiles(
        load(spark, data_dir, "rounds"), load(spark, data_dir, "ratings")
    )


def partnership_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each partnership's results with those predicted by its ratings."""
    return records.partnership_records(
        load(spark, data_dir, "games"), load(spark, data_dir, "ratings")
    )


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of opponents."""
    return records.head_to_head(load(spark, data_dir, "games"))


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's longest and current streaks."""
    return records.win_streaks(load(spark, data_dir, "games"))


def player_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group players into pools connected by shared games."""
    return pools.player_pools(load(spark, data_dir, "games"))


def collusion_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts that lose or pass top cards to specific opponents more than expected."""
    rounds, games, ratings = (
        load(spark, data_dir, name) for name in ("rounds", "games", "ratings")
    )
    return collusion.collusion_suspects(rounds, games, ratings)
