"""Partition sizing for cases where Spark cannot choose the right parallelism by itself."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tricktally.settings import TASK_ROWS

# With at least this many partitions per core, the scheduler balances out uneven partition sizes.
_MIN_TASK_WAVES = 2
# Narrow rows per task: the minimum that justifies the task overhead, and the maximum it can comfortably cache.
_FEWEST_ROWS, _MOST_ROWS = 50_000, 5_000_000


def repartition_if_needed(df: DataFrame, *key: str, fewest_tasks: int = 1) -> DataFrame:
    """Repartition a scan over all cores and at least ``fewest_tasks`` tasks, unless it has enough partitions already.

    Log text compresses so well that one file or row group can hold much of the data. Rows are range-partitioned by
    ``key``, so that each task writes to few output directories. Streaming micro-batches are of unknown size and are
    always repartitioned.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming:
        return df.repartition(n_cores, *key)
    if df.rdd.getNumPartitions() >= max(_MIN_TASK_WAVES * n_cores, fewest_tasks):
        return df
    return df.repartitionByRange(max(n_cores, fewest_tasks), *key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count. Passing it explicitly stops AQE coalescing small partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(spark: SparkSession, n_rows: int) -> int:
    """Return the partition count for a table cached across iterations, since AQE does not resize cached partitions."""
    parallelism = min(spark.sparkContext.defaultParallelism, n_rows // _FEWEST_ROWS)
    return max(parallelism, math.ceil(n_rows / _MOST_ROWS), 2)


def tasks_for(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for an in-memory stage, which Spark would base on the much smaller compressed size."""
    return max(partitions_for(spark, n_rows), math.ceil(n_rows / TASK_ROWS.get(spark)))


def distinct_wide(df: DataFrame, *key: str) -> DataFrame:
    """Deduplicate wide rows in bounded-size tasks, assuming few distinct rows per ``key``.

    A plain ``distinct`` would first load a whole file split into one hash table, at thirty times its size on disk.
    """
    return df.repartition(tasks_for(df.sparkSession, df.count()), *key).distinct()
