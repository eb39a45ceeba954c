"""Read the full contents of a large number of small files, given a file listing.

Files on a *direct* file system are opened by the tasks through PyArrow, so their paths never pass through the driver.
All others are read one page at a time with Spark's reader, which uses the session's Hadoop settings and credentials.
Both methods produce the same rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator
from functools import cache
from urllib.parse import urlsplit

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.errors import AnalysisException, IllegalArgumentException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType

from tricktally import schemas
from tricktally.functions.expressions import to_aliased_columns
from tricktally.schemas import TEXT, TIME, build_schema
from tricktally.settings import PAGE_FILES, get_size_in_bytes, get_direct_file_systems
from tricktally.sources import files
from tricktally.sources.listing import paginate
from tricktally.sources.literals import create_local_dataframe
from tricktally.sources.scratch import spill_files, materialise_pages

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CONTENTS_SCHEMA = build_schema(
    {"file_path": TEXT, "modified_at": TIME, "content": BinaryType(), "fault": TEXT}
).toNullable()
_ARROW_SCHEMA = to_arrow_schema(_CONTENTS_SCHEMA)
# Estimated cost in bytes of opening a file (used to size tasks), and the target size of an Arrow batch.
_OPENING_BYTES, _BATCH_BYTES = 32 << 10, 8 << 20
# File-specific errors mapped to fault codes. Any other error, such as a lost connection, fails the read.
_PYTHON_FAULTS = {FileNotFoundError: "missing", PermissionError: "no_access"}
_JAVA_FAULTS = {
    "Permission denied": "no_access",
    "AccessDeniedException": "no_access",
    "FileNotFoundException": "missing",
    "ChecksumException": "damaged",
    "BlockMissingException": "damaged",
    "URISyntaxException": "unusable_name",
}


def read_files(listing: DataFrame) -> DataFrame:
    """Return each listed file's ``file_path``, ``modified_at`` and binary ``content``, or a ``fault`` if unreadable.

    Files are decompressed based on their extension, such as ``.gz``. The content is otherwise unchanged.
    """
    spark = listing.sparkSession
    is_direct = F.substring_index("file_path", ":", 1).isin(
        *get_direct_file_systems(spark)
    )
    direct_bytes_expr = F.sum(F.when(is_direct, F.col("size") + _OPENING_BYTES))
    direct_bytes, n_hadoop_files = listing.agg(
        direct_bytes_expr, F.count_if(~is_direct)
    ).first()

    # Range partitioning by path keeps a split's files together, so each task writes to few output partitions.
    n_partitions_by_size = math.ceil(
        (direct_bytes or 0)
        / get_size_in_bytes(spark, "spark.sql.files.maxPartitionBytes")
    )
    n_partitions = max(n_partitions_by_size, 2 * spark.sparkContext.defaultParallelism)
    direct_contents = (
        listing.where(is_direct)
        .repartitionByRange(n_partitions, "file_path")
        .mapInArrow(_read_directly, _CONTENTS_SCHEMA)
    )
    if not n_hadoop_files:
        return direct_contents
    page_size = PAGE_FILES.get(spark)
    hadoop_files = listing.where(~is_direct).repartitionByRange(
        math.ceil(n_hadoop_files / page_size), "file_path"
    )
    page_dfs = (
        df
        for page in paginate(hadoop_files.toLocalIterator(), page_size)
        for df in _read_with_spark(spark, page)
    )
    return direct_contents.union(
        materialise_pages(spark, page_dfs, _CONTENTS_SCHEMA, "contents")
    )


def batch_by_bytes(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Group file rows into Arrow batches by byte size rather than row count."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(dict(zip(_ARROW_SCHEMA.names, row)))
        batch_bytes += len(batch[-1]["content"] or b"") + _OPENING_BYTES
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _ARROW_SCHEMA)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, _ARROW_SCHEMA)


def classify_file_error(error: Exception) -> str:
    """Map a Hadoop client error to a fault code, re-raising it if it is not file-specific."""
    for pattern, fault in _JAVA_FAULTS.items():
        if pattern in str(error):
            return fault
    raise error


def _read_directly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    get_file_system = cache(
        lambda scheme, host: FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}://{host}/"
        )
    )

    def read_file(file_path: str) -> tuple[bytes | None, str | None]:
        scheme, host = urlsplit(file_path)[:2]
        fs, base_path = get_file_system(scheme, host)
        path = file_path.partition(":")[2].removeprefix(f"//{host}")
        try:
            with fs.open_input_stream(
                base_path.rstrip("/") + path, compression=None
            ) as stream:
                return _decompress(path, stream.read()), None
        except tuple(_PYTHON_FAULTS) as error:
            return None, _PYTHON_FAULTS[type(error)]

    listed_files = (file for batch in batches for file in batch.to_pylist())
    yield from batch_by_bytes(
        (file["file_path"], file["modified_at"], *read_file(file["file_path"]))
        for file in listed_files
    )


def _read_with_spark(spark: SparkSession, page: list[Row]) -> Iterator[DataFrame]:
    """Read a page of files with Spark, then individually open the few it skips (empty, hidden or unreadable)."""
    reader = spark.read.options(
        ignoreCorruptFiles=True, ignoreMissingFiles=True, recursiveFileLookup=True
    )
    paths = {file.file_path for file in page if file.size}
    try:
        texts = reader.text([*map(files.escape, paths)], wholetext=True)
    except AnalysisException:
        texts = reader.text(
            [files.escape(path) for path in paths if files.exists(spark, path)],
            wholetext=True,
        )
    with spill_files(spark, "page") as spill:
        contents = spill(
            texts.select(
                *to_aliased_columns(
                    file_path=files.FILE_PATH_EXPR,
                    content="binary(value)",
                    fault="string(NULL)",
                )
            )
        )
        yield contents.join(
            F.broadcast(create_local_dataframe(spark, page, schemas.MANIFEST)),
            "file_path",
        )
        loaded_paths = {
            file_path for (file_path,) in contents.select("file_path").collect()
        }
    for batch in batch_by_bytes(
        (path, mtime, *_read_single_file(spark, path))
        for path, _, mtime in page
        if path not in loaded_paths
    ):
        yield spark.createDataFrame(pa.Table.from_batches([batch]), _CONTENTS_SCHEMA)


def _read_single_file(
    spark: SparkSession, file_path: str
) -> tuple[bytes | None, str | None]:
    try:
        return _decompress(file_path, files.read_bytes(spark, file_path)), None
    except (Py4JJavaError, IllegalArgumentException) as error:
        return None, classify_file_error(error)


def _decompress(path: str, content: bytes) -> bytes:
    """Decompress ``content`` by file extension, returning it unchanged if no codec is detected or decoding fails."""
    try:
        return pa.input_stream(
            pa.py_buffer(content), compression=pa.Codec.detect(path).name
        ).read()
    except (OSError, TypeError, ValueError):
        return content
