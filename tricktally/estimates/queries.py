"""Estimation queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricktally.estimates import resampling, similar_hands, sketches
from tricktally.sources.tables import load


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player and partnership counts, per split and cumulatively."""
    return sketches.approx_active_players(load(spark, data_dir, "games"))


def approx_rating_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rating quantiles over players and over hands played."""
    return sketches.approx_rating_cutoffs(
        load(spark, data_dir, "ratings"), load(spark, data_dir, "rounds")
    )


def approx_common_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent plays, grouped by the exact cards played."""
    return sketches.approx_common_plays(load(spark, data_dir, "turns"))


def sample_hands_by_stratum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, balanced sample of hands, stratified by rating stratum and call type."""
    return resampling.sample_hands_by_stratum(
        load(spark, data_dir, "rounds"), load(spark, data_dir, "ratings")
    )


def bootstrap_call_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute call success rates with bootstrap standard errors."""
    return resampling.bootstrap_call_success(
        load(spark, data_dir, "rounds"), load(spark, data_dir, "ratings")
    )


def similar_grand_hands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed Grand call to a successful call with a similar hand."""
    return similar_hands.similar_grand_hands(load(spark, data_dir, "rounds"))
