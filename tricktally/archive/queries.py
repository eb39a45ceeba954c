"""Data quality and maintenance queries for the round archive in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricktally.archive import continuity, duplicates, reconciliation
from tricktally.plans import archive
from tricktally.sources.scratch import new_scratch_path
from tricktally.sources.tables import load, table_path


def validate_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per round and violated validation rule."""
    return archive.validate_rounds(
        spark, table_path(data_dir, "rounds"), new_scratch_path(spark, "validation")
    )


def export_rounds_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive to CSV and return the rows read back from the export."""
    return archive.export_csv(
        spark, table_path(data_dir, "rounds"), new_scratch_path(spark, "export")
    )


def upsert_rerun_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive with the reparsed games upserted."""
    rounds_path = table_path(data_dir, "rounds")
    reruns_path = table_path(data_dir, "rerun_rounds")
    return archive.merge_reruns(
        spark, rounds_path, reruns_path, new_scratch_path(spark, "archive")
    )


def round_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of missing rounds in each game."""
    return continuity.round_gaps(load(spark, data_dir, "rounds"))


def seat_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mid-game player substitutions."""
    return continuity.seat_substitutions(load(spark, data_dir, "rounds"))


def repeated_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rounds whose exact deal already occurred in another game."""
    return duplicates.find_duplicate_deals(load(spark, data_dir, "rounds"))


def reconcile_turns_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the turns and rounds tables, returning a status for each round."""
    return reconciliation.reconcile_turns_rounds(
        load(spark, data_dir, "turns"), load(spark, data_dir, "rounds")
    )
