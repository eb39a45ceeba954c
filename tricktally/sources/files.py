"""Hadoop FileSystem helpers for any supported path, and job-scoped temporary directories."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_SUCCESS"
# Writer options that force the _SUCCESS marker, so ``is_committed`` works even on clusters that disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Writer options that suppress the marker, so the output stays uncommitted until ``mark_committed`` is called.
NO_SUCCESS_MARKER_OPTIONS = dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false")
# SQL expression for a row's source file path, in the same format as ``qualify_path``.
FILE_PATH_EXPR = "regexp_replace(url_decode(replace(_metadata.file_path, '+', '%2B')), '^([^/]+:)///', '$1/')"


def join(directory: str, *names: str) -> str:
    """Join path segments onto ``directory``, which may be a URI."""
    return "/".join([str(directory).rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified, unescaped path, such as ``hdfs://host/logs`` or ``file:/logs``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def decode_uri(uri: str) -> str:
    """Convert a URI from ``DataFrame.inputFiles`` to the format returned by ``qualify_path``."""
    return re.sub("^([^/]+:)///", r"\1/", unquote(uri))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a committed Spark job."""
    return exists(spark, join(path, _COMMIT_MARKER))


def mark_committed(spark: SparkSession, path: str) -> None:
    """Write the ``_SUCCESS`` marker that ``is_committed`` checks for."""
    write_bytes(spark, join(path, _COMMIT_MARKER), b"")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_tail(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read the last ``n_bytes`` of a file of any size, or the whole file if it is shorter."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        stream.seek(max(fs.getFileStatus(hadoop_path).getLen() - n_bytes, 0))
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def list_children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names in a directory, excluding those Spark hides. Empty if the directory does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.isDirectory(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not _is_hidden(name))


def list_committed_children(
    spark: SparkSession, directory: str, glob: str
) -> list[str]:
    """Return the names of the subdirectories that match ``glob`` and have a ``_SUCCESS`` marker."""
    fs, pattern = _get_fs_and_path(spark, join(escape(directory), glob, _COMMIT_MARKER))
    return [
        marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or []
    ]


def expand_glob(spark: SparkSession, glob: str) -> list[tuple[str, int | None, int]]:
    """Return (qualified path, size, mtime in microseconds) for each match. The size is None for directories."""
    fs, pattern = _get_fs_and_path(spark, glob)
    return [_status_to_entry(status) for status in fs.globStatus(pattern) or []]


def entries(
    spark: SparkSession, directory: str
) -> Iterator[tuple[str, int | None, int]]:
    """Lazily list the direct children of a directory, in the same format as ``expand_glob``."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        yield _status_to_entry(statuses.next())


def first_file_name(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first non-hidden file found at or under a path or glob, without a full listing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    for match in fs.globStatus(hadoop_path) or []:
        name = _first_file_name(fs, match)
        if name is not None:
            return name
    return None


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    path = join(parent, f"{purpose}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def escape_glob(path: str) -> str:
    """Return a glob that matches exactly the given file."""
    directory, slash, name = escape(path).rpartition("/")
    return f"{directory}{slash}{{{name}}}"


def escape(path: str) -> str:
    """Escape the glob metacharacters in ``path``."""
    return re.sub(r"([\\{}\[\]*?,])", r"\\\1", str(path))


def _status_to_entry(status) -> tuple[str, int | None, int]:
    size = None if status.isDirectory() else status.getLen()
    return status.getPath().toString(), size, 1000 * status.getModificationTime()


def _first_file_name(fs, status) -> str | None:
    if status.isFile():
        return status.getPath().getName()
    children = fs.listStatusIterator(status.getPath())
    while children.hasNext():
        child = children.next()
        name = (
            None
            if _is_hidden(child.getPath().getName())
            else _first_file_name(fs, child)
        )
        if name is not None:
            return name
    return None


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
