"""Parse logs into one typed row per move, including the events that the turn table omits."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.ingest import layout
from tricktally.ingest.cutting import split_all_files_into_rounds, with_sections


def parse_log_events(logs: DataFrame) -> DataFrame:
    """Return the moves of every round that has a body, even if its file or header is malformed."""
    return explode_moves(
        with_sections(split_all_files_into_rounds(logs)), "file_path", "round"
    )


def explode_moves(rounds: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``keep_cols`` plus ``move_no``, ``kind``, ``seat``, ``player``, ``cards`` and ``detail`` for each move.

    ``kind`` is play, pass, call, wish, dragon, blank or unknown; ``detail`` holds a wish or an unrecognized line.
    """
    lines = with_columns(rounds, lines=r"split(body, '\n')").selectExpr(
        *keep_cols, "posexplode(slice(lines, 2, size(lines) - 2)) AS (move_no, line)"
    )
    kind_cases_sql = " ".join(
        rf"WHEN line RLIKE r'\A{pattern}\z' THEN '{kind}'"
        for kind, pattern in layout.MOVES.items()
    )
    moves = with_columns(
        lines,
        kind=f"CASE {kind_cases_sql} WHEN line = '' THEN 'blank' ELSE 'unknown' END",
        after_colon="rtrim(substring_index(line, ': ', -1))",
    )
    moves = with_columns(
        moves,
        tag="""CASE WHEN kind = 'pass' THEN substring_index(line, ' ', 1)
                    WHEN kind = 'play' THEN substring_index(line, ':', 1)
                    WHEN kind IN ('call', 'dragon') THEN after_colon END""",
    )
    return moves.select(
        *keep_cols,
        "move_no",
        "kind",
        *to_aliased_columns(
            seat="int(substr(tag, 2, 1))",
            player="substr(tag, 4)",
            cards="if(kind = 'play', split(after_colon, ' '), NULL)",
            detail="CASE kind WHEN 'wish' THEN substr(line, instr(line, ':') + 1) WHEN 'unknown' THEN line END",
        ),
    )
