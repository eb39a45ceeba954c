"""Split log files into one row per round, and rounds into their sections.

The output has the round's lineage columns, followed by ``round``, ``text`` and ``file_fault``.
A file that is rejected as a whole produces a single row with round -1, its full text and the rejection reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.ingest import layout
from tricktally.operators.parallelism import repartition_if_needed

WHOLE_FILE_ROUND = -1
# Rejection reason for a raw file that could not be read and therefore has null text.
UNREADABLE_FILE_REASON = "unreadable_file"

_STORAGE_ORDER = ("split_no", "file_path", "game_id", "round")
# Checking for NUL characters is much faster than calling replace() on text that has none.
_WITHOUT_NULS = "if(contains(log_text, chr(0)), replace(log_text, chr(0)), log_text)"
_FILE_NAME = "substring_index(file_path, '/', -1)"


def with_file_metadata(logs: DataFrame) -> DataFrame:
    """Add ``text`` with NULs removed, ``game_id`` (null if the file name is not a valid id) and a ``complete`` flag."""
    files = with_columns(
        logs, text=_WITHOUT_NULS, stem=f"substring_index({_FILE_NAME}, '.', 1)"
    )
    after_last_score_sql = f"trim(TRAILING '{layout.WHITESPACE}' FROM substring_index(text, '{layout.SCORE_WORD}', -1))"
    return with_columns(
        files,
        game_id=f"if(stem RLIKE r'{layout.GAME_ID}', try_cast(stem AS bigint), NULL)",
        complete=rf"(contains(text, '{layout.SCORE_WORD}') AND NOT contains({after_last_score_sql}, '\n')) IS TRUE",
    ).drop("stem")


def split_logs_into_rounds(logs: DataFrame, min_tasks: int = 1) -> DataFrame:
    """Split single-game files into rounds, with ``file_path``, ``split_no`` and ``game_id``."""
    files = with_columns(
        with_file_metadata(logs),
        file_fault=f"""CASE WHEN game_id IS NULL THEN 'bad_name'
                            WHEN text IS NULL THEN '{UNREADABLE_FILE_REASON}'
                            WHEN NOT complete THEN 'incomplete_file'
                            WHEN NOT contains(text, '{layout.ROUND_MARKER}') THEN 'no_rounds' END""",
    )
    return _split_into_rounds(
        files,
        [*(name for name in logs.columns if name != "log_text"), "game_id"],
        min_tasks,
    )


def split_bundles_into_rounds(bundles: DataFrame) -> DataFrame:
    """Split multi-game files into rounds. ``game_id`` combines the file name and the game's index in the file.

    Each input row is a whole file or, if ``first_place`` is present, a chunk of games starting at that index.
    """
    start_index_sql = (
        "first_place" if "first_place" in bundles.columns else "0 AS first_place"
    )
    explode_games_sql = f"posexplode_outer(split({_WITHOUT_NULS}, '{layout.GAME_SEPARATOR}')) AS (place, text)"
    games = with_columns(
        bundles.selectExpr("file_path", start_index_sql, explode_games_sql),
        game_id=f"concat({_FILE_NAME}, '_', first_place + place)",
        file_fault=f"if(text IS NULL, '{UNREADABLE_FILE_REASON}', NULL)",
    )
    return _split_into_rounds(games, ["file_path", "game_id"])


def split_all_files_into_rounds(logs: DataFrame) -> DataFrame:
    """Split all files into rounds, with ``file_path``, without validating file names or completeness."""
    return _split_into_rounds(
        logs.select(
            "file_path",
            *to_aliased_columns(text=_WITHOUT_NULS, file_fault="string(NULL)"),
        ),
        ["file_path"],
    )


def with_sections(rounds: DataFrame) -> DataFrame:
    """Add the header lines as ``head`` (null if malformed) and the ``body`` text (null if missing).

    The body is trimmed and prefixed with a newline, so its moves are exactly the lines between two newlines.
    """
    sections = with_columns(
        rounds,
        halves=f"if(file_fault IS NULL, split(text, '{layout.BODY_MARKER}', 2), NULL)",
    )
    return with_columns(
        sections,
        head=rf"if(halves[0] RLIKE r'{layout.HEADER}', split(halves[0], '\n'), NULL)",
        body=rf"'\n' || btrim(get(halves, 1), '{layout.WHITESPACE}')",
    )


def _split_into_rounds(
    games: DataFrame, lineage_cols: list[str], min_tasks: int = 1
) -> DataFrame:
    """Split text on the round marker, dropping the leading segment (index 0) unless it represents a rejected file."""
    segments_sql = rf"if(file_fault IS NULL, split(text, r'\Q{layout.ROUND_MARKER}\E'), array(text))"
    rounds = (
        games.selectExpr(
            *lineage_cols, "file_fault", f"posexplode({segments_sql}) AS (place, piece)"
        )
        .filter("place > 0 OR file_fault IS NOT NULL")
        .selectExpr(*lineage_cols, "place - 1 AS round", "piece AS text", "file_fault")
    )
    return repartition_if_needed(
        rounds,
        *(name for name in _STORAGE_ORDER if name in rounds.columns),
        fewest_tasks=min_tasks,
    )
