"""Ingest queries over a data directory. Any output tables are written to a new directory in shared scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricktally.ingest import deliveries, events
from tricktally.ingest.cutting import split_logs_into_rounds
from tricktally.ingest.turns import validate_turns
from tricktally.plans import ingest
from tricktally.sources.scratch import new_scratch_path
from tricktally.sources.tables import load, table_path


def ingest_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest hands, gives, calls, finishing positions and scores per file, round and seat."""
    result = ingest.ingest_rounds(
        spark, table_path(data_dir, "game_logs"), new_scratch_path(spark, "ingest")
    )
    return result.rows.drop("split_no")


def ingest_best_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rounds from only the best file for each game, so no game is counted twice."""
    logs_path = table_path(data_dir, "game_logs")
    output_path = new_scratch_path(spark, "ingest")
    return ingest.ingest_rounds(
        spark, logs_path, output_path, best_only=True
    ).rows.drop("split_no")


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files and rounds rejected by the round ingest, with the rejection reason."""
    quarantine = ingest.quarantine_logs(
        spark, table_path(data_dir, "game_logs"), new_scratch_path(spark, "quarantine")
    )
    return quarantine.select("file_path", "round", "reason")


def ingest_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every play and pass, with the player's hand before the turn."""
    result = ingest.ingest_turns(
        spark, table_path(data_dir, "game_logs"), new_scratch_path(spark, "ingest")
    )
    return result.rows.drop("split_no")


def turn_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files and rounds rejected by the turn ingest, with the rejection reason."""
    validated = validate_turns(
        split_logs_into_rounds(load(spark, data_dir, "game_logs"))
    )
    return validated.filter("reason IS NOT NULL").select("file_path", "round", "reason")


def ingest_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest rounds from the older multi-game files."""
    return ingest.ingest_bundles(
        spark, table_path(data_dir, "log_bundles"), new_scratch_path(spark, "ingest")
    ).rows


def rebuild_legacy_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the legacy archive from the logs, returning its seat rows and every excluded round or file."""
    return ingest.rebuild_legacy_archive(
        spark, table_path(data_dir, "game_logs"), new_scratch_path(spark, "legacy")
    )


def log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per logged move."""
    return events.parse_log_events(load(spark, data_dir, "game_logs"))


def best_log_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best log file for each delivered game."""
    return deliveries.best_log_per_game(load(spark, data_dir, "game_logs"))


def split_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data was delivered, parsed and rejected per split."""
    return deliveries.split_health(load(spark, data_dir, "game_logs"))
