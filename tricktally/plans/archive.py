"""Jobs that validate, convert and update the round archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tricktally import schemas
from tricktally.archive.reruns import get_latest_runs
from tricktally.archive.validation import broken_rules
from tricktally.operators.lookup import lookup
from tricktally.operators.parallelism import (
    distinct_wide,
    shuffle_partitions,
    tasks_for,
)
from tricktally.operators.seats import SEATS
from tricktally.settings import TASK_ARCHIVE_BYTES, get_size_in_bytes, overridden
from tricktally.sources import files
from tricktally.sources.csv_files import stringify_arrays, read_csv, write_csv
from tricktally.sources.legacy import read_rounds, union_rounds, union_turns
from tricktally.sources.stored import GAME_ID_PARTITIONING, StoredTable
from tricktally.sources.tables import read_validated, save


def validate_rounds(spark: SparkSession, rounds: str, output: str) -> DataFrame:
    """Split the archive into valid and quarantined rounds, and return one row per round and violated rule.

    A single write partitions ``output``/rounds into ``verdict=accepted``, which downstream jobs read, and
    ``verdict=quarantined``, whose rows list the violated ``rules``. A missing column, a type mismatch or a null in a
    required column fails the job before anything is written.
    """
    rounds_df = read_validated(spark, rounds, schemas.ROUNDS)
    schemas.check_required(rounds_df, schemas.ROUNDS)
    with overridden(spark, _task_size_options(spark, rounds_df.count() // len(SEATS))):
        violations_df = save(broken_rules(rounds_df), files.join(output, "faults"))
    verdict = F.when(F.isnull("rules"), schemas.ACCEPTED).otherwise(schemas.QUARANTINED)
    with overridden(
        spark,
        _task_size_options(spark, violations_df.count()) | _sort_free_options(spark),
    ):
        classified_df = lookup(rounds_df, violations_df, schemas.ROUND_KEY).withColumn(
            "verdict", verdict
        )
        save(classified_df, files.join(output, "rounds"), partition_by=["verdict"])
    return violations_df.select(*schemas.ROUND_KEY, F.explode("rules").alias("rule"))


def _task_size_options(spark: SparkSession, held_rounds: int) -> dict[str, int]:
    """Return Spark options that limit the archive bytes per input partition and the rounds per shuffle partition."""
    max_partition_bytes = get_size_in_bytes(spark, "spark.sql.files.maxPartitionBytes")
    return {
        "spark.sql.files.maxPartitionBytes": min(
            max_partition_bytes, TASK_ARCHIVE_BYTES.get(spark)
        ),
        "spark.sql.shuffle.partitions": max(
            shuffle_partitions(spark), tasks_for(spark, held_rounds)
        ),
    }


def _sort_free_options(spark: SparkSession) -> dict[str, int]:
    """Return Spark options that stream the wide archive rows through the join and write, buffering only violations."""
    partition_bytes = get_size_in_bytes(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    )
    return {
        # Spark sorts a task's rows by verdict unless it can open more writers than there are verdict values.
        "spark.sql.maxConcurrentOutputFileWriters": 3,
        # Prefer a shuffled hash join to a sort-merge join. Unlike a hint, this still lets Spark broadcast the
        # violations if there are few.
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": partition_bytes,
    }


def migrate_rounds(
    spark: SparkSession, datasets: Sequence[str], output: str
) -> DataFrame:
    """Migrate legacy round datasets to a single table with current column names and string game ids.

    A missing column or a null in any column but ``wish`` fails the job before existing output is modified.
    """
    rounds_df = union_rounds(spark, datasets)
    schemas.check_required(rounds_df, schemas.TEXT_ID_ROUNDS)
    return save(rounds_df, output)


def migrate_turns(
    spark: SparkSession, datasets: Sequence[str], output: str
) -> DataFrame:
    """Migrate legacy turn datasets to a single table with current column names.

    A missing column or a null in a required column fails the job before existing output is modified.
    """
    turns_df = union_turns(spark, datasets)
    schemas.check_required(turns_df, schemas.TURNS)
    return save(turns_df, output)


def export_csv(spark: SparkSession, rounds: str, output: str) -> DataFrame:
    """Export a round dataset as CSV with a header, overwriting existing output, and return the data read back."""
    flattened_df = stringify_arrays(read_rounds(spark, rounds))
    write_csv(flattened_df, output)
    return read_csv(spark, output, flattened_df.schema)


def archive_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the incrementally updated archive at ``path``: the round columns plus each game's source ``run_no``."""
    return StoredTable(
        spark, path, schemas.RERUN_ROUNDS, key=["game_id"], part=GAME_ID_PARTITIONING
    )


def merge_reruns(
    spark: SparkSession, rounds: str, reruns: str, output: str
) -> DataFrame:
    """Upsert the latest run of each game into the archive at ``output`` and return the updated archive.

    The first call initializes the table from ``rounds`` as run 0. A merge is atomic and writes only the replaced
    games. Runs may arrive out of order and more than once.
    """
    table = archive_table(spark, output)
    if not table.steps():
        archive_df = distinct_wide(
            read_validated(spark, rounds, schemas.ROUNDS), *schemas.SEAT_KEY
        )
        table.write(0, archive_df.withColumn("run_no", F.lit(0)))
    reruns_df = read_validated(spark, reruns, schemas.RERUN_ROUNDS)
    table.write(
        table.next_step(),
        get_latest_runs(reruns_df, stored=table.rows_of(reruns_df.select("game_id"))),
    )
    return table.read()
