"""Helpers to write raw files, mount them on a Hadoop-only file system and count Spark jobs."""

from __future__ import annotations

from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from tests.support.tables import settings


def write_files(folder: Path, contents: dict[str, str | bytes]) -> str:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


@contextmanager
def behind_hadoop(spark, folder: Path):
    """Mount the folder with ViewFS and yield a URI that resolves only through this session's configuration."""
    mount_table = uuid4().hex
    with settings(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./store": folder.as_uri()}
    ):
        yield f"viewfs://{mount_table}/store"


@contextmanager
def counting_jobs(spark):
    """Yield a function that returns the number of Spark jobs started within this context."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
