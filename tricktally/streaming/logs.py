"""Ingest logs as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tricktally import schemas
from tricktally.functions.expressions import to_aliased_columns
from tricktally.ingest.cutting import split_logs_into_rounds
from tricktally.ingest.rounds import parse_rounds
from tricktally.ingest.turns import validate_turns, parse_turns
from tricktally.ingest.verdicts import Ingested, accepted, prepare_for_write
from tricktally.operators.lookup import lookup_computed
from tricktally.sources import files
from tricktally.sources.scratch import checkpoint
from tricktally.sources.stored import GAME_ID_PARTITIONING, StoredTable
from tricktally.sources.tables import read_back
from tricktally.streaming.feeds import (
    DEFAULT_TRIGGER,
    Pace,
    read_log_streams,
    run,
    run_stream,
)

_SOURCE_FILES_SCHEMA = schemas.build_schema(
    {"game_id": schemas.LONG, "modified_at": schemas.TIME, "file_path": schemas.TEXT}
)
_TURNS_SCHEMA = StructType(
    [StructField("file_path", schemas.TEXT, nullable=False), *schemas.TURNS.fields]
)


def keep_rounds(
    spark: SparkSession,
    logs: str,
    output: str,
    raw_files: bool = False,
    pace: Pace = DEFAULT_TRIGGER,
) -> Ingested:
    """Append each incoming log's rounds and quarantined rows to ``output``/rounds, exactly once.

    Spark's file sink keeps its log of committed files there, so read the table from its root, not a subdirectory.
    """
    path = files.join(output, "rounds")
    for stream, trigger in read_log_streams(spark, logs, output, raw_files, pace):
        parsed_rounds = prepare_for_write(
            parse_rounds(split_logs_into_rounds(stream)), schemas.ROUNDS
        )
        run_stream(
            parsed_rounds.writeStream.format("parquet")
            .partitionBy("verdict")
            .option("path", path),
            output,
            trigger,
        )
    return Ingested.of(read_back(spark, path, parsed_rounds.schema))


def keep_turns(
    spark: SparkSession,
    logs: str,
    output: str,
    raw_files: bool = False,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain and return the turns in ``output``/turns, using each game's latest file that contains turns.

    ``output``/files tracks each game's source file, and ``output``/quarantine holds the rejected records.
    """
    turns_table = StoredTable(
        spark,
        files.join(output, "turns"),
        _TURNS_SCHEMA,
        key=["game_id"],
        part=GAME_ID_PARTITIONING,
    )
    sources_table = StoredTable(
        spark,
        files.join(output, "files"),
        _SOURCE_FILES_SCHEMA,
        key=["game_id"],
        part=GAME_ID_PARTITIONING,
    )
    quarantine_table = StoredTable(
        spark, files.join(output, "quarantine"), schemas.QUARANTINE
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        validated = checkpoint(validate_turns(split_logs_into_rounds(batch)))
        quarantine_table.write(batch_id, validated.filter("reason IS NOT NULL"))

        incoming_files = validated.filter("reason IS NULL").selectExpr(
            *_SOURCE_FILES_SCHEMA.names, "true AS is_new"
        )
        existing_files = sources_table.rows_of(
            incoming_files.select("game_id"), before=batch_id
        ).selectExpr("*", "false AS is_new")
        latest_files = (
            incoming_files.union(existing_files)
            .groupBy("game_id")
            .agg(
                *to_aliased_columns(file="max(struct(modified_at, file_path, is_new))")
            )
        )
        sources_table.write(
            batch_id, latest_files.select("game_id", "file.*").filter("is_new")
        )

        outdated_files = incoming_files.select("file_path").subtract(
            sources_table.written(batch_id).select("file_path")
        )
        latest_turns = parse_turns(
            split_logs_into_rounds(
                lookup_computed(batch, outdated_files, "file_path", "left_anti")
            )
        )
        turns_table.write(
            batch_id, schemas.enforce_schema(accepted(latest_turns), schemas.TURNS)
        )

    for stream, trigger in read_log_streams(spark, logs, output, raw_files, pace):
        run(stream, output, trigger, process_batch)
    return turns_table.read()
