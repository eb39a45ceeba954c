"""Checkpointing and scratch storage for intermediate results that must survive executor loss.

All data is written to the shared directory configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from tricktally.functions.expressions import to_aliased_columns
from tricktally.sources import files
from tricktally.sources.literals import empty

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory. It must be configured except in local mode, which falls back to a temporary one."""
    scratch_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if scratch_dir:
        return scratch_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tricktally-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return files.join(get_scratch_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the scratch directory, truncating its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_scratch_dir(df.sparkSession))
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, **aggregates: str) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and return it along with aggregate metrics observed in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(observation, *to_aliased_columns(**aggregates))
    )
    return checkpointed_df, observation.get


def materialise_pages(
    spark: SparkSession, pages: Iterable[DataFrame], schema: StructType, purpose: str
) -> DataFrame:
    """Append each page to a scratch table before fetching the next, then return the combined table."""
    path = new_scratch_path(spark, purpose)
    for page in pages:
        page.select(*schema.names).write.parquet(path, mode="append")
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else empty(spark, schema)
    )


@contextmanager
def spill_files(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to scratch Parquet files and reads it back. Files are deleted on exit.

    Unlike checkpoints, these files support column pruning and give Spark accurate size statistics.
    """
    with files.temporary_folder(spark, get_scratch_dir(spark), purpose) as spill_dir:

        def spill(df: DataFrame) -> DataFrame:
            path = files.join(spill_dir, uuid.uuid4().hex)
            df.write.parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield spill


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across several outputs and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
