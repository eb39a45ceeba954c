"""Jobs that parse raw logs once and write both the valid and the quarantined rows.

The output is partitioned into ``verdict=accepted`` and ``verdict=quarantined``. Downstream jobs read only the former.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tricktally import schemas
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.ingest.cutting import split_bundles_into_rounds, split_logs_into_rounds
from tricktally.ingest.deliveries import deduplicate_logs
from tricktally.ingest.rounds import parse_rounds
from tricktally.ingest.turns import parse_turns
from tricktally.ingest.verdicts import Ingested, get_rejected_rows, prepare_for_write
from tricktally.schemas import ACCEPTED, QUARANTINED
from tricktally.settings import TASK_LOG_BYTES
from tricktally.sources import files
from tricktally.sources.bundles import read_bundles
from tricktally.sources.legacy import ROUND_COLUMN_RENAMES
from tricktally.sources.listing import list_tree
from tricktally.sources.logs import as_log_table, find_logs, read_logs
from tricktally.sources.scratch import spill_files
from tricktally.sources.tables import truncate_splits, read_back, overwrite_splits, save
from tricktally.sources.trees import read_files

log = logging.getLogger(__name__)


def list_logs(spark: SparkSession, logs: str, output: str) -> DataFrame:
    """Write a manifest of a log directory. Other jobs accept it in place of the directory to skip file listing."""
    return save(list_tree(spark, logs), output)


def pack_logs(spark: SparkSession, logs: str, output: str) -> DataFrame:
    """Compact a log directory into a Parquet table, so that downstream jobs need not list and open millions of files.

    Contents are preserved byte for byte, including empty and hidden files, and paths are relative to the directory.
    Only the splits present in ``logs`` are overwritten. ``output``/_faults reports unreadable and non-UTF-8 files; the
    latter are stored with replacement characters, and the report retains their original bytes.
    """
    manifest_df = find_logs(spark, logs, schemas.MANIFEST, with_hidden=True)
    root = files.join(files.qualify_path(spark, logs), "")
    path = F.col("file_path")
    contents_df = with_columns(
        as_log_table(read_files(manifest_df), "content", "fault"),
        file_path=F.when(
            path.startswith(root), F.substr(path, F.lit(len(root) + 1))
        ).otherwise(path),
        fault="coalesce(fault, if(is_valid_utf8(string(content)), NULL, 'not_utf8'))",
        content="if(is_valid_utf8(string(content)), NULL, content)",
    )
    with spill_files(spark, "pack") as spill:
        contents_df = spill(contents_df)
        error_counts = dict(
            contents_df.groupBy("split_no").agg(F.count("fault")).collect()
        )
        logs_df = contents_df.filter("log_text IS NOT NULL").select(
            *schemas.GAME_LOGS.names
        )
        stored_df = overwrite_splits(
            logs_df.hint("rebalance", "split_no"),
            output,
            error_counts,
            compression="zstd",
        )
        report_path = files.join(output, "_faults")
        overwrite_splits(
            contents_df.filter("fault IS NOT NULL").drop("log_text"),
            report_path,
            error_counts,
        )
    if any(error_counts.values()):
        log.warning(
            "%d files are unreadable or not UTF-8; see %s",
            sum(error_counts.values()),
            report_path,
        )
    return stored_df


def ingest_rounds(
    spark: SparkSession,
    logs: str,
    output: str,
    best_only: bool = False,
    strict: bool = True,
) -> Ingested:
    """Parse single-game logs into accepted and quarantined rounds, partitioned by split.

    Only the splits present in ``logs`` are overwritten. A game that appears in several files gets rows from each, or
    only from the best file if ``best_only`` is set. Unless ``strict``, rounds with an invalid third give are accepted.
    """
    logs_df = read_logs(spark, logs)
    selected_df = deduplicate_logs(logs_df) if best_only else logs_df
    parsed_df = parse_rounds(
        split_logs_into_rounds(selected_df, _count_write_tasks(logs_df)), strict
    )
    return _overwrite_splits(
        prepare_for_write(parsed_df.drop("bad_give"), schemas.ROUNDS), output
    )[0]


def rebuild_legacy_archive(spark: SparkSession, logs: str, output: str) -> DataFrame:
    """Rebuild the round archive in its legacy layout, including the rounds it accepted despite an invalid third give.

    Writes one dataset per split to ``output``/archive, and the same rounds with their source files and the quarantined
    rows to ``output``/parsed. Only the splits present in ``logs`` are overwritten. Returns every seat with ``status``
    kept or kept_bad_give, and every rejected round or file with seat -1 and the rejection reason as its status.
    """
    logs_df = read_logs(spark, logs)
    parsed_df = parse_rounds(
        split_logs_into_rounds(logs_df, _count_write_tasks(logs_df)), strict=False
    )
    result, splits = _overwrite_splits(
        prepare_for_write(parsed_df, schemas.ROUNDS), files.join(output, "parsed")
    )
    legacy_cols = (
        F.col(name).alias(legacy_name)
        for legacy_name, name in ROUND_COLUMN_RENAMES.items()
    )
    archive_df = result.rows.filter(F.col("split_no").isin(*splits)).select(
        *legacy_cols, "split_no"
    )
    overwrite_splits(archive_df, files.join(output, "archive"), splits)

    status = to_aliased_columns(status="if(bad_give, 'kept_bad_give', 'kept')")
    accepted_df = result.rows.select(
        "file_path", "split_no", *schemas.ROUNDS.names, *status
    )
    rejected_df = result.quarantine.selectExpr(
        "file_path", "split_no", "round", "-1 AS seat", "reason AS status"
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def ingest_turns(
    spark: SparkSession, logs: str, output: str, gift_on_dragon_turn: bool = False
) -> Ingested:
    """Parse single-game logs into accepted turns and quarantined rows, partitioned by split.

    Only the splits present in ``logs`` are overwritten. ``gift_on_dragon_turn`` records the recipient of the Dragon's
    trick on the Dragon's own turn instead of the next one.
    """
    logs_df = read_logs(spark, logs)
    parsed_df = parse_turns(
        split_logs_into_rounds(logs_df, _count_write_tasks(logs_df)),
        gift_on_dragon_turn,
    )
    return _overwrite_splits(prepare_for_write(parsed_df, schemas.TURNS), output)[0]


def ingest_bundles(spark: SparkSession, bundles: str, output: str) -> Ingested:
    """Parse multi-game files into accepted and quarantined rounds, overwriting existing output.

    Files may be of any size, since large ones are split across tasks.
    """
    parsed_df = parse_rounds(split_bundles_into_rounds(read_bundles(spark, bundles)))
    return Ingested.of(
        save(
            prepare_for_write(parsed_df, schemas.TEXT_ID_ROUNDS),
            output,
            partition_by=["verdict"],
        )
    )


def quarantine_logs(spark: SparkSession, logs: str, output: str) -> DataFrame:
    """Write to ``output`` only the rows that round ingestion would reject, to validate a delivery in advance."""
    return save(
        get_rejected_rows(parse_rounds(split_logs_into_rounds(read_logs(spark, logs)))),
        output,
    )


def _count_write_tasks(logs: DataFrame) -> int:
    """Derive the task count from text size, not file size, since each task sorts all its rows by output partition."""
    text_bytes = logs.selectExpr("coalesce(sum(octet_length(log_text)), 0)").first()[0]
    return math.ceil(text_bytes / TASK_LOG_BYTES.get(logs.sparkSession))


def _overwrite_splits(parsed_df: DataFrame, path: str) -> tuple[Ingested, set[int]]:
    """Overwrite the splits present in ``parsed_df`` and return the full stored result and those split numbers."""
    spark = parsed_df.sparkSession
    observation = Observation()
    split_exprs = {
        verdict: f"collect_set(if(verdict = '{verdict}', split_no, NULL))"
        for verdict in (ACCEPTED, QUARANTINED)
    }
    observed_df = parsed_df.observe(
        observation,
        *to_aliased_columns(rows="count(seat)", rejects="count(reason)", **split_exprs),
    )
    writer = observed_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, mode="overwrite", partitionBy=["verdict", "split_no"])

    metrics = observation.get
    splits = {*metrics[ACCEPTED], *metrics[QUARANTINED]}
    log.info(
        "splits %s: %d rows, %d files or rounds quarantined",
        sorted(splits),
        metrics["rows"],
        metrics["rejects"],
    )
    for verdict in (ACCEPTED, QUARANTINED):
        partition_path = files.join(path, f"verdict={verdict}")
        truncate_splits(
            parsed_df.drop("verdict", "split_no"),
            partition_path,
            splits.difference(metrics[verdict]),
        )
    return Ingested.of(read_back(spark, path, parsed_df.schema)), splits
