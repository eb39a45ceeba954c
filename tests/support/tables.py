"""Write, read and compare small tables."""

from __future__ import annotations

import math
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tricktally import schemas


def write_table(path: Path, table_name: str, rows: list[dict]) -> str:
    """Write rows to a Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(schemas.TABLES[table_name].toNullable())
        ),
        path,
    )
    return str(path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table as a Parquet file in ``folder`` and return the directory path."""
    for table_name, rows in tables.items():
        write_table(folder / f"{table_name}.parquet", table_name, rows)
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def read_rows_by_key(
    data_dir: str, table_name: str, key_columns: list[str]
) -> dict[tuple, dict]:
    return {
        tuple(row[column] for column in key_columns): row
        for row in read_rows(data_dir, table_name)
    }


def make_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the named table's schema."""
    schema = schemas.TABLES[table_name].toNullable()
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def dying_once(df):
    """Return the same rows, but fail each task's first attempt after it emits all its batches to force a retry."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


@contextmanager
def settings(spark, changes: dict[str, str]):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def assert_same_rows(
    actual: DataFrame | list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets. Floats may differ by ``tolerance``, relative or absolute."""

    def sort_key(row: dict):
        values = [row[column] for column in sorted(row)]
        return repr([v for v in values if not isinstance(v, float)]), [
            v for v in values if isinstance(v, float)
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return type(left) is type(right) and left == right

    actual_rows = collect_dicts(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} != {list(expected_row)}"
        assert all(
            values_match(actual_row[column], expected_row[column])
            for column in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected
    ), f"{len(actual_rows)} rows instead of {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match DuckDB's result for ``sql`` on the tables in ``data_dir``."""
    spark_types = {
        "INTEGER": "int",
        "VARCHAR": "string",
        "VARCHAR[]": "array<string>",
        "TIMESTAMP": "timestamp_ntz",
    }
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        columns = [row[:2] for row in connection.execute(f"DESCRIBE {sql}").fetchall()]
        expected_rows = connection.execute(sql).fetchall()
    expected_dtypes = [
        (name, spark_types.get(duckdb_type, duckdb_type.lower()))
        for name, duckdb_type in columns
    ]
    assert (
        actual_df.dtypes == expected_dtypes
    ), f"{actual_df.dtypes} != {expected_dtypes}"
    assert_same_rows(
        actual_df, [dict(zip(actual_df.columns, row)) for row in expected_rows]
    )
