"""Readers for raw logs from a Parquet table of file contents, a directory of log files, or a file manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tricktally import schemas
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.sources import files
from tricktally.sources.listing import list_tree
from tricktally.sources.tables import validate_and_select, read_dataset
from tricktally.sources.trees import read_files


def read_logs(spark: SparkSession, path: str) -> DataFrame:
    """Read logs as ``schemas.GAME_LOGS``, with one row per file, including empty or unreadable raw files."""
    source_df = find_logs(spark, path, schemas.GAME_LOGS)
    return as_log_table(read_files(source_df)) if is_listing(source_df) else source_df


def find_logs(
    spark: SparkSession, path: str, schema: StructType, with_hidden: bool = False
) -> DataFrame:
    """Return the table matching ``schema`` at ``path``, or a file listing if it holds raw files or a manifest."""
    if not is_parquet_dataset(spark, path):
        return list_tree(spark, path, with_hidden)
    df = read_dataset(spark, path)
    if not is_listing(df):
        return validate_and_select(df, schema)
    # Normalise URIs without a host to Hadoop's single-slash format.
    manifest_df = schemas.enforce_schema(
        validate_and_select(df, schemas.MANIFEST), schemas.MANIFEST
    )
    validated_uri_expr = "if(file_path RLIKE '^[^/]+:/', file_path, raise_error('not a URI in the manifest: ' || file_path))"
    return with_columns(
        manifest_df,
        file_path=f"regexp_replace({validated_uri_expr}, '^([^/]+:)///', '$1/')",
    )


def is_listing(df: DataFrame) -> bool:
    """Return whether ``df`` is a file listing rather than a table of log contents."""
    return "size" in df.columns and "log_text" not in df.columns


def is_parquet_dataset(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a Parquet dataset, based on its extension or that of its first file."""
    return path.rstrip("/").endswith(".parquet") or (
        files.first_file_name(spark, path) or ""
    ).endswith(".parquet")


def as_log_table(contents_df: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Convert file contents to the columns of ``schemas.GAME_LOGS``. ``log_text`` is null for unreadable files.

    ``split_no`` comes from the nearest ancestor directory named ``split_N`` and defaults to 0. Invalid UTF-8 bytes
    become replacement characters.
    """
    columns = to_aliased_columns(
        file_path="file_path",
        split_no="coalesce(try_cast(regexp_extract(file_path, '(?s).*/split_(-?[0-9]+)/') AS int), 0)",
        modified_at="modified_at",
        log_text="make_valid_utf8(string(content))",
    )
    return contents_df.select(*columns, *passthrough_columns)
