"""Reader for multi-game log files, which may be far too large for a single task.

A game's id is its position in the file, which a task starting mid-file cannot know. A large file is therefore read
once, in byte-range *blocks* with one record per game, and the records are materialised in read order. The position is
then a running count: the games in preceding blocks (from one summary row per block) plus the preceding games in the
same block. This avoids shuffling the log text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tricktally import schemas
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.ingest.layout import GAME_SEPARATOR
from tricktally.operators.lookup import lookup_computed
from tricktally.settings import get_size_in_bytes
from tricktally.sources import files
from tricktally.sources.logs import as_log_table, find_logs, is_listing
from tricktally.sources.scratch import new_scratch_path
from tricktally.sources.tables import save
from tricktally.sources.trees import read_files

_BLOCK_KEY = ["file_path", "block_start"]
_WHOLE_FILE_COLUMNS = ["file_path", "0L AS first_place", "log_text"]
# The reader misses a separator that contains a NUL, or that follows other dashes right at the end of its buffer.
# The parser does detect these, so a record may contain additional games.
_MAY_CONTAIN_MULTIPLE_GAMES = (
    f"contains(value, chr(0)) OR contains(value, '{GAME_SEPARATOR}')"
)


def read_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Read chunks of whole games from a table, directory or manifest as ``file_path``, ``first_place``, ``log_text``.

    A file small enough for one task becomes a single chunk. Larger files are split across tasks at game boundaries.
    """
    source_df = find_logs(spark, path, schemas.LOG_BUNDLES)
    if not is_listing(source_df):
        return source_df.selectExpr(*_WHOLE_FILE_COLUMNS)
    # Spark's reader skips hidden files, which a manifest may list.
    is_large = (F.col("size") > _max_split_bytes(source_df)) & ~F.col(
        "file_path"
    ).rlike("/[._][^/]*$")
    whole_files = as_log_table(read_files(source_df.filter(~is_large))).selectExpr(
        *_WHOLE_FILE_COLUMNS
    )
    # Safe to collect: each large file produces at least two tasks, so there are fewer paths than tasks.
    large_paths = [
        file_path
        for (file_path,) in source_df.filter(is_large)
        .select("file_path")
        .distinct()
        .collect()
    ]
    return (
        whole_files.union(_add_record_positions(_read_records(spark, large_paths)))
        if large_paths
        else whole_files
    )


def _max_split_bytes(listing: DataFrame) -> int:
    """Compute the maximum input split size in bytes, as Spark does for its built-in file sources."""
    spark = listing.sparkSession
    bytes_per_core = (
        listing.agg(F.sum("size")).first()[0] or 0
    ) // spark.sparkContext.defaultParallelism
    min_bytes, max_bytes = (
        get_size_in_bytes(spark, f"spark.sql.files.{name}")
        for name in ("openCostInBytes", "maxPartitionBytes")
    )
    return min(max_bytes, max(min_bytes, bytes_per_core))


def _read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read separator-delimited records, each with its block and a ``record`` id that is consecutive within the block.

    The result is materialised because a second scan could use different block boundaries if the cluster is resized.
    """
    reader = spark.read.options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False, recursiveFileLookup=True
    )
    columns = to_aliased_columns(
        file_path=files.FILE_PATH_EXPR,
        block_start="_metadata.file_block_start",
        record="monotonically_increasing_id()",
        log_text="make_valid_utf8(value)",
        further=f"if({_MAY_CONTAIN_MULTIPLE_GAMES}, size(split(replace(value, chr(0)), '{GAME_SEPARATOR}')) - 1, 0)",
    )
    raw_records = reader.text([*map(files.escape, paths)], lineSep=GAME_SEPARATOR)
    return save(raw_records.select(*columns), new_scratch_path(spark, "bundles"))


def _add_record_positions(records: DataFrame) -> DataFrame:
    blocks = records.groupBy(*_BLOCK_KEY).agg(
        *to_aliased_columns(
            first_record="min(record)",
            games="count(*) + sum(further)",
            with_further="collect_list(if(further > 0, struct(record, further), NULL))",
        )
    )
    running_total = F.sum("games").over(
        Window.partitionBy("file_path").orderBy("block_start")
    )
    with_offsets = lookup_computed(
        records,
        with_columns(blocks, games_before=running_total - F.col("games")),
        _BLOCK_KEY,
    )
    extra_games_before = "aggregate(with_further, 0L, (n, other) -> n + if(other.record < record, other.further, 0))"
    position = to_aliased_columns(
        first_place=f"games_before + record - first_record + {extra_games_before}"
    )
    return with_offsets.select("file_path", *position, "log_text")
