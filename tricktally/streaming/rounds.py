"""Tables maintained incrementally from the stream of parsed rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tricktally import schemas
from tricktally.functions.expressions import to_aliased_columns
from tricktally.games.outcomes import game_outcomes
from tricktally.plans.games import outcomes_table
from tricktally.reports.by_rating import call_rates, sum_call_rates
from tricktally.schemas import DOUBLE, FLOAT, INT, LONG, SEAT_KEY, TEXT, build_schema
from tricktally.sources import files
from tricktally.sources.stored import GAME_ID_PARTITIONING, StoredTable
from tricktally.sources.tables import read_validated
from tricktally.streaming.feeds import DEFAULT_TRIGGER, Pace, run, read_table_stream

_SEAT_KEY_COLUMNS = {"game_id": LONG, "round": INT, "seat": INT}
_SCORES_SCHEMA = build_schema({**_SEAT_KEY_COLUMNS, "player": TEXT, "score": INT})
_CALL_RATES_SCHEMA = build_schema(
    {
        "stratum": TEXT,
        "call_type": TEXT,
        "hands": LONG,
        "wins": LONG,
        "win_rate": DOUBLE,
    }
)
_RESULT_COLUMNS = {"player": TEXT, "out_pos": FLOAT, "score": INT}
_SEAT_EVENTS_SCHEMA = build_schema(
    {**_SEAT_KEY_COLUMNS, **_RESULT_COLUMNS, "turn": INT, "n_cards": INT},
    optional=[*_RESULT_COLUMNS, "turn", "n_cards"],
)
_ACTIVITY_SCHEMA = build_schema(
    {
        **_SEAT_KEY_COLUMNS,
        **_RESULT_COLUMNS,
        "plays": LONG,
        "passes": LONG,
        "cards_put": LONG,
    }
)


def keep_outcomes(
    spark: SparkSession, rounds: str, output: str, pace: Pace = DEFAULT_TRIGGER
) -> DataFrame:
    """Maintain and return game outcomes in ``output``/outcomes. Rounds may arrive in any order.

    Input rows are deduplicated. A game is deleted if new rounds leave it without an outcome.
    """
    scores_table = StoredTable(
        spark, files.join(output, "scores"), _SCORES_SCHEMA, part=GAME_ID_PARTITIONING
    )
    game_outcomes_table = outcomes_table(spark, files.join(output, "outcomes"))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_scores = scores_table.add_unseen(batch_id, batch)
        affected_game_ids = new_scores.select("game_id").distinct()
        game_scores = new_scores.union(
            scores_table.rows_of(affected_game_ids, before=batch_id)
        )
        game_outcomes_table.write(
            batch_id, game_outcomes(game_scores), removed=affected_game_ids
        )

    run(
        read_table_stream(spark, rounds, schemas.ROUNDS, pace).select(
            *_SCORES_SCHEMA.names
        ),
        output,
        pace,
        process_batch,
    )
    return game_outcomes_table.read()


def keep_call_rates(
    spark: SparkSession,
    rounds: str,
    ratings: str,
    output: str,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain and return win rates by rating stratum and call type in ``output``/rates. Input is not deduplicated."""
    saved_ratings = read_validated(spark, ratings, schemas.RATINGS)
    rates_table = StoredTable(
        spark,
        files.join(output, "rates"),
        _CALL_RATES_SCHEMA,
        key=["stratum", "call_type"],
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        rates_table.write(
            batch_id,
            sum_call_rates(
                call_rates(batch, saved_ratings).unionByName(
                    rates_table.read(before=batch_id)
                )
            ),
        )

    hands_stream = read_table_stream(spark, rounds, schemas.ROUNDS, pace).select(
        "player", "gr_tichu", "tichu", "out_pos"
    )
    run(hands_stream, output, pace, process_batch)
    return rates_table.read()


def keep_seat_activity(
    spark: SparkSession,
    turns: str,
    rounds: str,
    output: str,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Join the turn and round streams into ``output``/activity, with each seat's play and pass counts and result.

    Either side of the join may arrive first, with no limit on the delay. Input rows are deduplicated.
    """
    events_table = StoredTable(
        spark,
        files.join(output, "events"),
        _SEAT_EVENTS_SCHEMA,
        part=GAME_ID_PARTITIONING,
    )
    activity_table = StoredTable(
        spark,
        files.join(output, "activity"),
        _ACTIVITY_SCHEMA,
        key=SEAT_KEY,
        part=GAME_ID_PARTITIONING,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = events_table.add_unseen(batch_id, batch)
        seat_events = new_events.union(
            events_table.rows_of(new_events.select(*SEAT_KEY), before=batch_id)
        )
        seat_activity = seat_events.groupBy(*SEAT_KEY).agg(
            *to_aliased_columns(
                **{name: f"max({name})" for name in _RESULT_COLUMNS},
                plays="count(n_cards)",
                passes="count(turn) - count(n_cards)",
                cards_put="coalesce(sum(n_cards), 0)",
            )
        )
        activity_table.write(
            batch_id, seat_activity.filter("player IS NOT NULL AND plays + passes > 0")
        )

    turns_stream = read_table_stream(spark, turns, schemas.TURNS, pace).selectExpr(
        *SEAT_KEY, "turn", "array_size(cards_played) AS n_cards"
    )
    results_stream = read_table_stream(spark, rounds, schemas.ROUNDS, pace).select(
        *SEAT_KEY, *_RESULT_COLUMNS
    )
    run(
        results_stream.unionByName(turns_stream, allowMissingColumns=True),
        output,
        pace,
        process_batch,
    )
    return activity_table.read()
