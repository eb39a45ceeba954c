"""Recursive file listing as a DataFrame, paginated so that no process holds an entire directory in memory.

Spark's built-in file sources keep every path in one process and skip zero-byte files. Here executors list mounted
directories breadth-first. The names in a directory must be read sequentially, but arrive in bulk. Size and
modification time need one stat call per file, so those calls are distributed across tasks even for a flat directory.

Other file systems are paginated through the session's Hadoop client, using its configuration and credentials.
Saving the listing as a *manifest* lets later jobs skip this work entirely.
"""

from __future__ import annotations

import math
import os
import re
import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tricktally import schemas
from tricktally.settings import PAGE_FILES
from tricktally.sources import files
from tricktally.sources.literals import create_local_dataframe
from tricktally.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    materialise_pages,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOUNTED_PREFIX = "file:"

_ARROW_SCHEMA = to_arrow_schema(schemas.MANIFEST.toNullable())
# Hadoop metadata files: checksums and the _SUCCESS marker.
_METADATA_FILE_PATTERN = re.compile(r"\..*\.crc|_SUCCESS", re.DOTALL)

# A manifest row: (path, size, mtime in microseconds since the Unix epoch). During listing, the size is None for
# directories, and the mtime is None for files whose metadata has not been fetched yet.
Entry = tuple[str, int | None, int | None]


def list_tree(spark: SparkSession, glob: str, with_hidden: bool = False) -> DataFrame:
    """Recursively list the files at or under a path or glob, as ``schemas.MANIFEST``.

    Names starting with a dot or an underscore are hidden. ``with_hidden`` includes hidden files, but Hadoop
    metadata files and the contents of hidden directories are always excluded.
    """
    return with_details(list_names(spark, glob, with_hidden))


def list_names(spark: SparkSession, glob: str, with_hidden: bool = False) -> DataFrame:
    """List files like ``list_tree``, but skip per-file stat calls. Filter the result, then call ``with_details``."""
    roots = files.expand_glob(spark, glob)
    if not roots:
        raise FileNotFoundError(f"nothing at {glob}")
    if roots[0][0].startswith(MOUNTED_PREFIX):
        return _list_on_executors(spark, roots, with_hidden)

    def walk(entries: Iterable[Entry]) -> Iterator[Entry]:
        for entry in entries:
            if entry[1] is None:
                yield from walk(
                    child
                    for child in files.entries(spark, entry[0])
                    if _should_list(child, with_hidden)
                )
            else:
                yield entry

    pages = (
        create_local_dataframe(spark, page, schemas.MANIFEST)
        for page in paginate(walk(roots), PAGE_FILES.get(spark))
    )
    return materialise_pages(spark, pages, schemas.MANIFEST, "listing")


def with_details(listing_df: DataFrame) -> DataFrame:
    """Fetch the sizes and modification times that ``list_names`` skipped, with about one page of files per task."""
    pending_df = listing_df.where("modified_at IS NULL")
    n_tasks = math.ceil(pending_df.count() / PAGE_FILES.get(listing_df.sparkSession))
    if not n_tasks:
        return listing_df
    enriched_df = checkpoint(
        pending_df.repartition(n_tasks, "file_path").mapInArrow(
            _stat_pages, pending_df.schema
        )
    )
    return enriched_df.union(listing_df.where("modified_at IS NOT NULL"))


def list_mounted_pages(
    directories: Iterable[str], page_files: int, with_hidden: bool = False
) -> Iterator[pa.RecordBatch]:
    """List the direct children of mounted directories, holding only one page in memory at a time."""
    entries = (
        entry
        for directory in directories
        for entry in _scan(directory)
        if _should_list(entry, with_hidden)
    )
    return map(_to_record_batch, paginate(entries, page_files))


def paginate(items: Iterable, page_size: int) -> Iterator[list]:
    """Yield consecutive lists of at most ``page_size`` items."""
    iterator = iter(items)
    while page := list(islice(iterator, page_size)):
        yield page


def _list_on_executors(
    spark: SparkSession, roots: list[Entry], with_hidden: bool
) -> DataFrame:
    page_files = PAGE_FILES.get(spark)
    parallelism = spark.sparkContext.defaultParallelism

    def expand_directories(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        directories = (
            path for batch in batches for path in batch["file_path"].to_pylist()
        )
        yield from list_mounted_pages(directories, page_files, with_hidden)

    level_dfs = [create_local_dataframe(spark, roots, schemas.MANIFEST)]
    n_dirs = sum(size is None for _, size, _ in roots)
    while n_dirs:
        dirs_df = (
            level_dfs[-1]
            .where("size IS NULL")
            .repartition(min(n_dirs, parallelism), "file_path")
        )
        level_df, metrics = checkpoint_with_metrics(
            dirs_df.mapInArrow(expand_directories, dirs_df.schema),
            n="count_if(size IS NULL)",
        )
        level_dfs.append(level_df)
        n_dirs = metrics["n"]
    return reduce(DataFrame.union, level_dfs).where("size IS NOT NULL")


def _scan(directory: str) -> Iterator[Entry]:
    """Yield directory entries, including broken symlinks and non-UTF-8 names so that the reader can report them."""
    with os.scandir(os.fsencode(directory.removeprefix(MOUNTED_PREFIX))) as entries:
        for entry in entries:
            path = f"{directory.rstrip('/')}/{entry.name.decode(errors='replace')}"
            if entry.is_dir():
                yield path, None, None
            elif entry.is_file() or not os.path.exists(entry):
                yield path, 0, None


def _stat_pages(pages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for page in filter(len, pages):
        yield _to_record_batch(
            [_stat_file(path) for path in page["file_path"].to_pylist()]
        )


def _stat_file(path: str) -> Entry:
    try:
        status = os.stat(path.removeprefix(MOUNTED_PREFIX).encode())
    except FileNotFoundError:
        return path, 0, 0
    return path, status.st_size, status.st_mtime_ns // 1000


def _to_record_batch(page: list[Entry]) -> pa.RecordBatch:
    return pa.record_batch([list(column) for column in zip(*page)], _ARROW_SCHEMA)


def _should_list(entry: Entry, with_hidden: bool) -> bool:
    path, size, _ = entry
    name = path.rpartition("/")[2]
    return name[0] not in "._" or (
        with_hidden and size is not None and not _METADATA_FILE_PATTERN.fullmatch(name)
    )
