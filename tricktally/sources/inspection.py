"""Distributed integrity checks that read the footer and decode the pages of each Parquet file under a directory.

A regular scan fails on the first corrupt file and reports nothing about the rest. Here corruption is returned as a
result row, so one pass is enough regardless of how many files there are or how many are corrupt.

Files too large for a single task are split across tasks by Spark's native reader, on any file system. Such a file is
valid if the decoded row count matches its footer. Corruption in these files costs one extra pass over all of them.
"""

from __future__ import annotations

import json
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.schemas import LONG, TEXT, build_schema
from tricktally.settings import get_size_in_bytes
from tricktally.sources import files
from tricktally.sources.listing import MOUNTED_PREFIX
from tricktally.sources.literals import create_local_dataframe
from tricktally.sources.scratch import checkpoint
from tricktally.sources.trees import classify_file_error

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_CONTENT = "is empty or cannot be opened"
BAD_FOOTER = "has no readable Parquet footer"
CORRUPT_PAGE = "has a damaged page"
MISSING_REQUIRED_VALUES = "lacks required values"

INSPECTION_SCHEMA = build_schema(
    {"file_path": TEXT, "layout": TEXT, "n_rows": LONG, "fault": TEXT}
).toNullable()
_ARROW_SCHEMA = to_arrow_schema(INSPECTION_SCHEMA)
# A Parquet file ends with the footer, a four-byte footer length, and these magic bytes.
_END_MARK, _TRAILER_BYTES = b"PAR1", 8
# Maximum size of a single read, either of a whole file or of a footer whose length field may be corrupt.
_MAX_FETCH_BYTES = 128 << 20


def inspect_files(spark: SparkSession, directory: str, schema: StructType) -> DataFrame:
    """Return ``file_path``, ``layout``, ``n_rows`` and ``fault`` for each non-hidden file at or under ``directory``.

    ``fault`` is null for valid files. ``layout`` is the file's schema as JSON, limited to the columns that match
    ``schema`` after name normalisation. Only those columns are decoded. Files may be of any size.
    """
    try:
        return _run_inspection(spark, directory, schema, pass_over_unreadable=False)
    except (Py4JJavaError, PySparkException) as error:
        # FAILED_READ_FILE means a file was unreadable on every task attempt, so the failure is not transient.
        if "FAILED_READ_FILE" not in str(error):
            raise
    return _run_inspection(spark, directory, schema, pass_over_unreadable=True)


def _run_inspection(
    spark: SparkSession, directory: str, schema: StructType, pass_over_unreadable: bool
) -> DataFrame:
    nullability = {field.name: field.nullable for field in schema}

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
                with (
                    pa.BufferReader(content.as_buffer())
                    if content.is_valid
                    else _open_mounted(path)
                ) as source:
                    rows.append(
                        {"file_path": path, **_inspect_file(source, nullability)}
                    )
            yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)

    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, ignoreCorruptFiles=pass_over_unreadable
    )
    files_df = reader.load(files.escape(directory))
    content_expr = (
        "binary(NULL)"
        if files.qualify_path(spark, directory).startswith(MOUNTED_PREFIX)
        else "content"
    )
    is_large = F.col("length") > min(
        get_size_in_bytes(spark, "spark.sql.files.maxPartitionBytes"), _MAX_FETCH_BYTES
    )
    small_files_df = files_df.where(~is_large).select(
        *to_aliased_columns(file_path=files.FILE_PATH_EXPR, content=content_expr)
    )
    large_paths = [
        path
        for (path,) in files_df.where(is_large)
        .selectExpr(files.FILE_PATH_EXPR)
        .collect()
    ]
    inspected_df = small_files_df.mapInArrow(inspect_batches, INSPECTION_SCHEMA).union(
        _inspect_large_files(spark, large_paths, nullability, pass_over_unreadable)
    )

    # Zero-byte files appear in inputFiles() but produce no rows, so default every file to NO_CONTENT.
    defaults_df = create_local_dataframe(
        spark,
        (
            [files.decode_uri(uri), None, None, NO_CONTENT]
            for uri in files_df.inputFiles()
        ),
        INSPECTION_SCHEMA,
    )
    combined_df = with_columns(inspected_df, was_read="true").union(
        with_columns(defaults_df, was_read="false")
    )
    results_df = combined_df.groupBy("file_path").agg(
        *to_aliased_columns(verdict="max_by(struct(layout, n_rows, fault), was_read)")
    )
    return checkpoint(results_df.select("file_path", "verdict.*"))


def _inspect_large_files(
    spark: SparkSession,
    paths: list[str],
    nullability: Mapping[str, bool],
    pass_over_unreadable: bool,
) -> DataFrame:
    """Inspect large files by reading their footers and running one scan per distinct file schema."""
    results, paths_by_schema = {}, defaultdict(list)
    for path in paths:
        results[path] = _inspect_file(
            pa.BufferReader(_read_footer(spark, path)), nullability, only_footer=True
        )
        if results[path].get("n_rows"):
            paths_by_schema[results[path]["layout"]].append(files.escape(path))

    options = {
        "ignoreCorruptFiles": pass_over_unreadable,
        "parquet.page.verify-checksum.enabled": True,
    }
    for schema_json, group_paths in paths_by_schema.items():
        file_schema = StructType.fromJson(json.loads(schema_json))
        df = (
            spark.read.schema(file_schema)
            .options(**options)
            .parquet(*group_paths, recursiveFileLookup=True)
        )
        null_predicate = (
            " OR ".join(
                f"`{name}` IS NULL"
                for name in file_schema.names
                if not nullability[_normalise_column_name(name)]
            )
            or "false"
        )
        # The hash is only computed to force Spark to decode every column.
        content_hash = F.max(F.hash(F.lit(0), *file_schema.names))
        aggregates = to_aliased_columns(
            decoded="count(*)",
            lacking=f"count_if({null_predicate})",
            content=content_hash,
        )
        for path, decoded_rows, null_count, _ in (
            df.groupBy(F.expr(files.FILE_PATH_EXPR)).agg(*aggregates).collect()
        ):
            results[path]["fault"] = _get_page_fault(
                results[path]["n_rows"], decoded_rows, null_count
            )
    rows = (
        [path, result.get("layout"), result.get("n_rows"), result["fault"]]
        for path, result in results.items()
    )
    return create_local_dataframe(spark, rows, INSPECTION_SCHEMA)


def _read_footer(spark: SparkSession, path: str) -> bytes:
    """Read a file's Parquet footer and trailer, if present. An unreadable file is treated as empty."""
    try:
        trailer = files.read_tail(spark, path, _TRAILER_BYTES)
        footer_length = (
            int.from_bytes(trailer.removesuffix(_END_MARK), "little")
            if trailer.endswith(_END_MARK)
            else 0
        )
        return files.read_tail(
            spark, path, min(footer_length + _TRAILER_BYTES, _MAX_FETCH_BYTES)
        )
    except Py4JJavaError as error:
        classify_file_error(error)
        return b""


def _open_mounted(path: str) -> pa.NativeFile:
    """Open a file on a mounted file system, treating it as empty if permission is denied."""
    try:
        return pa.OSFile(path.removeprefix(MOUNTED_PREFIX))
    except PermissionError:
        return pa.BufferReader(b"")


def _inspect_file(
    source: pa.NativeFile, nullability: Mapping[str, bool], only_footer: bool = False
) -> dict:
    """Inspect one file. Pages are assumed corrupt until decoded; with ``only_footer``, the caller must decode them."""
    result = {"fault": BAD_FOOTER if source.size() else NO_CONTENT}
    try:
        parquet_file = pq.ParquetFile(source, page_checksum_verification=True)
        declared_fields = {
            field.name: field
            for field in parquet_file.schema_arrow
            if _normalise_column_name(field.name) in nullability
        }
        file_schema = from_arrow_schema(
            pa.schema(declared_fields.values()), prefer_timestamp_ntz=True
        ).toNullable()
        result = {
            "layout": file_schema.json(),
            "n_rows": parquet_file.metadata.num_rows,
            "fault": CORRUPT_PAGE,
        }
        required_columns, decoded_rows, null_count = (
            [
                name
                for name in declared_fields
                if not nullability[_normalise_column_name(name)]
            ],
            0,
            0,
        )
        should_decode = parquet_file.num_row_groups and not only_footer
        for batch in (
            parquet_file.iter_batches(columns=list(declared_fields), use_threads=False)
            if should_decode
            else []
        ):
            decoded_rows += len(batch)
            null_count += sum(batch[name].null_count for name in required_columns)
        result["fault"] = _get_page_fault(result["n_rows"], decoded_rows, null_count)
    except (
        OSError,
        UnicodeDecodeError,
        pa.ArrowInvalid,
        pa.ArrowNotImplementedError,
    ) as error:
        # An OS-level error does not indicate that the file is corrupt.
        if getattr(error, "errno", None):
            raise
    return result


def _get_page_fault(
    expected_rows: int, decoded_rows: int, null_count: int
) -> str | None:
    if decoded_rows != expected_rows:
        return CORRUPT_PAGE
    return MISSING_REQUIRED_VALUES if null_count else None


def _normalise_column_name(name: str) -> str:
    return name.lower().replace("-", "_")
