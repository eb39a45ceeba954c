"""Constant DataFrames that are embedded in the query plan."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame through Arrow, so it becomes a local relation and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    nullable_schema = schema.toNullable()
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(nullable_schema)), nullable_schema
    )


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame using ``LIMIT 0``, so the optimizer can eliminate joins against it."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
