"""Tables maintained incrementally from the stream of game results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StructField, StructType

from tricktally import schemas
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.games.fingerprints import (
    SPLIT_FINGERPRINTS_SCHEMA,
    fingerprints_to_df,
    collect_fingerprints,
    merge_fingerprints,
    compute_fingerprints,
)
from tricktally.games.results import HAS_BOTH_SIDES, appearances, filter_ratable_games
from tricktally.rating.ledger import RatingLedger
from tricktally.schemas import INT, LONG, TEXT, TIME, build_schema
from tricktally.sources import files
from tricktally.sources.scratch import checkpoint, checkpoint_with_metrics
from tricktally.sources.stored import (
    GAME_ID_PARTITIONING,
    StoredTable,
    week_number_expr,
)
from tricktally.sources.tables import read_optional
from tricktally.streaming.feeds import DEFAULT_TRIGGER, Pace, run, read_table_stream

SESSION_GAP_MINUTES = 60

_LATEST_GAMES_SCHEMA = StructType(
    [*schemas.GAMES.fields, StructField("splits", ArrayType(INT))]
)
_DAILY_GAMES_SCHEMA = build_schema({"play_date": DateType(), "game_id": LONG})
_DAILY_PLAYERS_SCHEMA = build_schema({"play_date": DateType(), "player_id": TEXT})
_DAILY_ACTIVITY_SCHEMA = build_schema(
    {"play_date": DateType(), "n_games": LONG, "n_players": LONG, "last_split": INT}
)
_APPEARANCES_SCHEMA = build_schema(
    {"game_id": LONG, "player_id": TEXT, "played_at": TIME}
)
_SESSIONS_SCHEMA = build_schema(
    {
        "week": LONG,
        "player_id": TEXT,
        "started_at": TIME,
        "ended_at": TIME,
        "n_games": LONG,
    }
)


def keep_ratings(
    spark: SparkSession,
    games: str,
    output: str,
    saved: str | None = None,
    rerate: bool = False,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain and return Elo ratings in ``output``/ratings as splits arrive, starting from ``saved``.

    A split may span any number of files and batches. Games that come after all rated games are rated incrementally.
    An out-of-order game in the latest split causes that split to be recomputed from ``output``/games. Games from an
    earlier split fail the stream, unless ``rerate`` allows recomputing from that split onwards. A backlog processed
    in size-limited batches is rated once, after the final batch.
    """
    ledger = RatingLedger(
        spark,
        files.join(output, "ratings"),
        read_optional(spark, saved, schemas.RATINGS),
        rerate,
    )
    games_table = StoredTable(
        spark, files.join(output, "games"), schemas.GAMES, part="split_no"
    )
    fingerprints_table = StoredTable(
        spark, files.join(output, "arrivals"), SPLIT_FINGERPRINTS_SCHEMA
    )

    def read_split_games(splits: dict) -> DataFrame:
        return games_table.rows_of(fingerprints_to_df(spark, splits).select("split_no"))

    def update_ratings() -> None:
        received_splits = collect_fingerprints(
            merge_fingerprints(fingerprints_table.read())
        )
        if extended_split := ledger.grown_split(received_splits):
            ledger.extend(read_split_games(extended_split), extended_split)
        if pending_splits := ledger.make_way(received_splits):
            ledger.advance(
                read_split_games(pending_splits), pending_splits, step_per_split=False
            )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id not in fingerprints_table.steps():
            fingerprints, metrics = checkpoint_with_metrics(
                compute_fingerprints(filter_ratable_games(batch)),
                lowest="min(split_no)",
            )
            if metrics["lowest"] is not None:
                ledger.check_arrival(metrics["lowest"])
                games_table.write(batch_id, filter_ratable_games(batch))
                fingerprints_table.write(batch_id, fingerprints)
        if pace.interval or not pace.files_per_batch:
            update_ratings()

    run(
        read_table_stream(spark, games, schemas.GAMES, pace),
        output,
        pace,
        process_batch,
    )
    update_ratings()
    return ledger.table.read()


def keep_latest_games(
    spark: SparkSession, games: str, output: str, pace: Pace = DEFAULT_TRIGGER
) -> DataFrame:
    """Upsert each game's latest valid result into ``output``/games and return the results with delivery counts.

    Rows missing a side go to ``output``/quarantine and never overwrite an existing result.
    """
    latest_table = StoredTable(
        spark,
        files.join(output, "games"),
        _LATEST_GAMES_SCHEMA,
        key=["game_id"],
        part=GAME_ID_PARTITIONING,
    )
    quarantine_table = StoredTable(
        spark, files.join(output, "quarantine"), schemas.GAMES
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming_games = with_columns(
            filter_ratable_games(batch), splits="array(split_no)"
        )
        merged_games = (
            incoming_games.unionByName(
                latest_table.rows_of(incoming_games.select("game_id"), before=batch_id)
            )
            .groupBy("game_id")
            .agg(
                *to_aliased_columns(
                    newest=f"max_by(struct({', '.join(schemas.GAMES.names[1:])}), split_no)",
                    splits="array_distinct(flatten(collect_set(splits)))",
                )
            )
        )
        latest_table.write(
            batch_id, merged_games.select("game_id", "newest.*", "splits")
        )
        quarantine_table.write(batch_id, batch.filter(f"NOT {HAS_BOTH_SIDES}"))

    run(
        read_table_stream(spark, games, schemas.GAMES, pace),
        output,
        pace,
        process_batch,
    )
    return with_columns(latest_table.read(), n_deliveries="size(splits)").drop("splits")


def keep_daily_activity(
    spark: SparkSession, games: str, output: str, pace: Pace = DEFAULT_TRIGGER
) -> DataFrame:
    """Maintain and return distinct game and player counts per play date in ``output``/days.

    Counts are incremented by the games and players not yet seen for that date, so late results need no full recount.
    """
    daily_games_table = StoredTable(
        spark,
        files.join(output, "day_games"),
        _DAILY_GAMES_SCHEMA,
        part=week_number_expr("play_date"),
    )
    daily_players_table = StoredTable(
        spark,
        files.join(output, "day_players"),
        _DAILY_PLAYERS_SCHEMA,
        part=week_number_expr("play_date"),
    )
    activity_table = StoredTable(
        spark, files.join(output, "days"), _DAILY_ACTIVITY_SCHEMA, key=["play_date"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        dated_games = with_columns(
            batch.filter("played_at IS NOT NULL"), play_date="CAST(played_at AS date)"
        )
        new_games = daily_games_table.add_unseen(batch_id, dated_games)
        new_players = daily_players_table.add_unseen(
            batch_id, appearances(dated_games, "play_date")
        )
        partial_counts = (
            activity_table.rows_of(dated_games.select("play_date"), before=batch_id)
            .union(dated_games.selectExpr("play_date", "0", "0", "split_no"))
            .union(new_games.selectExpr("play_date", "1", "0", "NULL"))
            .union(new_players.selectExpr("play_date", "0", "1", "NULL"))
        )
        agg_exprs = to_aliased_columns(
            n_games="sum(n_games)",
            n_players="sum(n_players)",
            last_split="max(last_split)",
        )
        activity_table.write(
            batch_id, partial_counts.groupBy("play_date").agg(*agg_exprs)
        )

    run(
        read_table_stream(spark, games, schemas.GAMES, pace),
        output,
        pace,
        process_batch,
    )
    return activity_table.read()


def keep_sessions(
    spark: SparkSession,
    games: str,
    output: str,
    gap_minutes: int = SESSION_GAP_MINUTES,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain and return player sessions in ``output``/sessions, merging sessions bridged by a late-arriving game.

    A session is stored in every ``week`` partition it overlaps, so finding a game's adjacent sessions only requires
    reading the surrounding weeks. Only changed sessions are written.
    """
    appearances_table = StoredTable(
        spark,
        files.join(output, "appearances"),
        _APPEARANCES_SCHEMA,
        part=GAME_ID_PARTITIONING,
    )
    sessions_table = StoredTable(
        spark,
        files.join(output, "sessions"),
        _SESSIONS_SCHEMA,
        key=_SESSIONS_SCHEMA.names[:3],
        part="week",
    )
    gap = f"INTERVAL {gap_minutes} MINUTES"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_appearances = appearances_table.add_unseen(
            batch_id,
            appearances(batch.filter("played_at IS NOT NULL"), "game_id", "played_at"),
        )
        # A player's games in the same gap-sized time bucket always belong to one session. Pre-aggregating them
        # limits even the most active player to one row per bucket, regardless of the number of games.
        time_bucket = f"timestampdiff(MINUTE, TIMESTAMP_NTZ '0001-01-01', played_at) div {gap_minutes}"
        intervals = new_appearances.groupBy(
            "player_id", *to_aliased_columns(slot=time_bucket)
        ).agg(
            *to_aliased_columns(
                started_at="min(played_at)",
                ended_at="max(played_at)",
                n_games="count(*)",
            )
        )
        lookup_keys = _explode_weeks(
            new_appearances, f"played_at - {gap}", f"played_at + {gap}"
        ).select("week", "player_id")
        existing = checkpoint(
            sessions_table.rows_of(lookup_keys, before=batch_id).drop("week").distinct()
        )
        merged = checkpoint(
            _merge_sessions(
                intervals.drop("slot").unionByName(existing), gap_minutes
            ).select(*existing.columns)
        )
        sessions_table.write(
            batch_id,
            _explode_weeks(merged.subtract(existing)),
            removed=_explode_weeks(existing.subtract(merged)),
        )

    run(
        read_table_stream(spark, games, schemas.GAMES, pace),
        output,
        pace,
        process_batch,
    )
    return (
        sessions_table.read()
        .filter(f"week = {week_number_expr('started_at')}")
        .drop("week")
    )


def _explode_weeks(
    df: DataFrame, start: str = "started_at", end: str = "ended_at"
) -> DataFrame:
    return with_columns(
        df,
        week=f"explode(sequence({week_number_expr(start)}, {week_number_expr(end)}))",
    )


def _merge_sessions(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each player's play intervals that overlap or are at most ``gap_minutes`` apart."""
    player_window = Window.partitionBy("player_id").orderBy("started_at", "ended_at")
    intervals = with_columns(
        intervals,
        reached=F.max("ended_at").over(
            player_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    session_id = F.expr(
        f"count_if(started_at - reached > INTERVAL {gap_minutes} MINUTES)"
    ).over(player_window)
    return (
        with_columns(intervals, sitting=session_id)
        .groupBy("player_id", "sitting")
        .agg(
            *to_aliased_columns(
                started_at="min(started_at)",
                ended_at="max(ended_at)",
                n_games="sum(n_games)",
            )
        )
    )
