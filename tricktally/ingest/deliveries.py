"""Deduplicate delivered log files and report data quality metrics per split."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.ingest import layout
from tricktally.ingest.cutting import (
    WHOLE_FILE_ROUND,
    with_file_metadata,
    split_logs_into_rounds,
)
from tricktally.ingest.rounds import parse_rounds
from tricktally.operators.lookup import lookup_computed


def best_log_per_game(logs: DataFrame) -> DataFrame:
    """Select one file per game, preferring complete over truncated, then most rounds, then latest, then first by path.

    File contents are compared by SHA-256 digest to avoid shuffling the log text.
    """
    files = with_file_metadata(logs).filter("game_id IS NOT NULL")
    files = files.select(
        "game_id",
        *to_aliased_columns(
            digest="sha2(text, 256)",
            demerit=rf"""named_struct('cut', NOT complete,
                                      'minus_rounds', -regexp_count(text, r'\Q{layout.ROUND_MARKER}\E'),
                                      'age', TIMESTAMP_NTZ '1970-01-01' - modified_at,
                                      'file_path', file_path)""",
        ),
    )
    games = files.groupBy("game_id").agg(
        *to_aliased_columns(
            best="min(demerit)", n_files="count(*)", n_versions="count(DISTINCT digest)"
        )
    )
    return games.selectExpr(
        "game_id",
        "best.file_path",
        "NOT best.cut AS complete",
        "-best.minus_rounds AS n_rounds",
        "n_files",
        "n_versions",
    )


def deduplicate_logs(logs: DataFrame) -> DataFrame:
    """Drop the logs that ``best_log_per_game`` does not select. Files whose name is not a game id are kept."""
    candidates = (
        with_file_metadata(logs).filter("game_id IS NOT NULL").select("file_path")
    )
    # The few duplicate paths are far more likely to fit in a broadcast than the selected ones, so anti-join on them
    # to avoid shuffling the log text.
    duplicate_paths = candidates.subtract(best_log_per_game(logs).select("file_path"))
    return lookup_computed(logs, duplicate_paths, "file_path", "left_anti")


def split_health(logs: DataFrame) -> DataFrame:
    """Count the files, bytes and rounds delivered per split, and the files and rounds that the round ingest rejects."""
    parsed = parse_rounds(
        split_logs_into_rounds(with_columns(logs, file_bytes="octet_length(log_text)"))
    )
    rounds = parsed.filter("seat IS NULL OR seat = 0")
    # Each file has exactly one row with round <= 0: either its rejection row or its round 0.
    splits = rounds.groupBy("split_no").agg(
        *to_aliased_columns(
            n_files="count_if(round <= 0)",
            n_bytes="sum(if(round <= 0, file_bytes, 0))",
            rejected_files=f"count_if(round = {WHOLE_FILE_ROUND})",
            n_rounds=f"count_if(round != {WHOLE_FILE_ROUND})",
            rejected_rounds=f"count_if(round != {WHOLE_FILE_ROUND} AND reason IS NOT NULL)",
        )
    )
    return with_columns(
        splits, sound_share="try_divide(n_rounds - rejected_rounds, n_rounds)"
    )
