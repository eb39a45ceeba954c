"""File-based streaming sources and helpers for running streaming queries over them."""

from __future__ import annotations

import itertools
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from tricktally import schemas
from tricktally.sources import files
from tricktally.sources.tables import exclude_quarantined
from tricktally.streaming.inbox import Inbox

# By default Spark ignores a file that is more than a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream. By default, the stream processes all available files in one batch and stops.

    With an ``interval`` such as '10 minutes', it keeps running and polls for new files at that interval.
    """

    files_per_batch: int | None = None
    interval: str | None = None


DEFAULT_TRIGGER = Pace()


def read_table_stream(
    spark: SparkSession, path: str, schema: StructType, pace: Pace
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream. A partitioned directory must not start empty."""
    source_path = files.escape_glob(path) if files.is_file(spark, path) else path
    return exclude_quarantined(
        _build_stream_reader(spark, pace).schema(schema).parquet(source_path)
    ).select(*schema.names)


def read_log_streams(
    spark: SparkSession, path: str, output: str, raw_files: bool, pace: Pace
) -> Iterator[tuple[DataFrame, Pace]]:
    """Yield ``schemas.GAME_LOGS`` streams with their trigger settings. Run each one before requesting the next.

    Parquet input yields a single stream. With ``raw_files``, raw logs are staged in ``output``/inbox, and a stream
    that drains the inbox is yielded after the first poll and after each later poll that finds new files.
    """
    if not raw_files:
        yield read_table_stream(spark, path, schemas.GAME_LOGS, pace), pace
        return
    inbox = Inbox(spark, files.join(output, "inbox"))
    drain_trigger = Pace(files_per_batch=pace.files_per_batch and 1)
    for poll_no in itertools.count():
        if inbox.admit(path, pace.files_per_batch) or poll_no == 0:
            yield read_table_stream(
                spark, inbox.parcels, schemas.GAME_LOGS, drain_trigger
            ), drain_trigger
        if not pace.interval:
            return
        time.sleep(
            spark.sql(f"SELECT INTERVAL '{pace.interval}'").first()[0].total_seconds()
        )


def run(
    stream: DataFrame,
    output: str,
    pace: Pace,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each batch and its ID. Select columns first: ``foreachBatch`` blocks column pruning."""
    run_stream(stream.writeStream.foreachBatch(process_batch), output, pace)


def run_stream(writer: DataStreamWriter, output: str, pace: Pace) -> None:
    """Start a streaming query and await termination, checkpointing next to its tables in ``output``/progress."""
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer.option("checkpointLocation", files.join(output, "progress")).trigger(
        **trigger
    ).start().awaitTermination()


def _build_stream_reader(spark: SparkSession, pace: Pace) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _UNLIMITED_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", pace.files_per_batch)
        if pace.files_per_batch
        else reader
    )
