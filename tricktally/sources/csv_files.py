"""CSV reader and writer with lossless round trips.

Files follow RFC 4180: a header, quotes doubled inside quoted fields and no backslash escapes. A null is written as an
empty field and an empty string as a pair of quotes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tricktally.functions.expressions import with_columns

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop next to quotes.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Fields may contain line breaks, so files are not splittable; keep each one small enough for a single task.
_ROWS_PER_FILE = 1_000_000


def stringify_arrays(df: DataFrame) -> DataFrame:
    """Convert each string array column to a string like ``['S2', 'Dr']``, preserving element order."""
    array_columns = [name for name, dtype in df.dtypes if dtype == "array<string>"]
    expr_template = (
        """if(size({0}) = 0, '[]', "['" || array_join({0}, "', '") || "']")"""
    )
    return with_columns(
        df, **{name: expr_template.format(f"`{name}`") for name in array_columns}
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame with no array columns as CSV, overwriting any existing output."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE).csv(
        path, mode="overwrite"
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of ``write_csv``. A malformed record or mismatched header fails the job."""
    # The reader maps empty fields to its null marker and would also read a quoted field equal to the marker
    # as null. A random marker that appears in no file avoids the ambiguity.
    null_marker = uuid.uuid4().hex
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, nullValue=null_marker, enforceSchema=False
    )
    return reader.csv(path, schema=schema, mode="FAILFAST")
