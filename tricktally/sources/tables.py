"""Read and write Parquet tables with declared schemas."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tricktally import schemas
from tricktally.sources import files
from tricktally.sources.literals import empty
from tricktally.sources.stored import StoredTable


def table_path(data_dir: str, name: str) -> str:
    """Return the path of one of ``schemas.TABLES`` in a data directory."""
    return files.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one of ``schemas.TABLES`` from a data directory."""
    return read_dataset(spark, table_path(data_dir, name), schemas.TABLES[name])


def read_dataset(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read any table written by a job: plain Parquet, a ``StoredTable`` or ingest output.

    Passing ``schema`` avoids a Spark job for schema inference.
    """
    if stored_table := StoredTable.find(spark, path):
        df = stored_table.read()
    else:
        df = exclude_quarantined(
            (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
        )
    return df if schema is None else df.select(*schema.names)


def exclude_quarantined(df: DataFrame) -> DataFrame:
    """Filter out the quarantined partition if ``df`` is ingest output (batch or streaming)."""
    return (
        df.filter(f"verdict = '{schemas.ACCEPTED}'") if "verdict" in df.columns else df
    )


def read_validated(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset's declared columns, raising ``SchemaError`` on a missing column or type mismatch."""
    return validate_and_select(read_dataset(spark, path), schema)


def validate_and_select(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate an existing DataFrame against ``schema`` and select the declared columns, as in ``read_validated``."""
    schemas.check_columns(df, schema)
    return df.selectExpr(*(f"`{name}` AS `{name}`" for name in schema.names))


def read_optional(
    spark: SparkSession, path: str | None, schema: StructType
) -> DataFrame:
    """Like ``read_validated``, but return an empty DataFrame if the dataset is missing. An invalid one still raises."""
    if path is None or not files.exists(spark, path):
        return empty(spark, schema)
    return read_validated(spark, path, schema)


def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the written data."""
    writer = df.write.options(
        partitionOverwriteMode="static", **files.SUCCESS_MARKER_OPTIONS
    )
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return read_back(df.sparkSession, path, df.schema)


def overwrite_splits(
    df: DataFrame, path: str, splits: Collection[int], **options: str
) -> DataFrame:
    """Write ``df`` partitioned by split, overwriting only the given ``splits``, and return the full table."""
    spark = df.sparkSession
    observation = Observation()
    writer = df.observe(observation, F.collect_set("split_no").alias("splits")).write
    writer.options(partitionOverwriteMode="dynamic", **options).parquet(
        path, mode="overwrite", partitionBy="split_no"
    )
    truncate_splits(
        df.drop("split_no"), path, set(splits).difference(observation.get["splits"])
    )
    return read_back(spark, path, df.schema)


def truncate_splits(template_df: DataFrame, path: str, splits: Collection[int]) -> None:
    """Truncate the given split partitions. Needed because dynamic overwrite skips partitions that receive no rows."""
    for split_no in splits:
        if files.exists(
            template_df.sparkSession,
            partition_path := files.join(path, f"split_no={split_no}"),
        ):
            save(empty(template_df.sparkSession, template_df.schema), partition_path)


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read output written with ``schema``, restoring any partition columns to their original positions."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)
