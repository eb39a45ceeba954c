"""Stage raw log files for streaming so that no file is skipped.

Spark's file source ignores zero-byte files and tracks every path it has seen in a single process. Raw files are
therefore staged in an *inbox* that manages its own offsets: each poll lists the source directory, excludes files
already staged, and writes the rest to the next numbered staging batch (``parcel-*``), a Parquet table of logs.
The stream reads these tables, so a replayed batch sees the same content even if the raw files have been deleted.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import SparkSession

from tricktally import schemas
from tricktally.sources import files
from tricktally.sources.listing import list_names, with_details
from tricktally.sources.logs import as_log_table
from tricktally.sources.scratch import checkpoint_with_metrics
from tricktally.sources.stored import StoredTable
from tricktally.sources.tables import read_back
from tricktally.sources.trees import read_files

log = logging.getLogger(__name__)

_SEEN_FILES_SCHEMA = schemas.build_schema({"file_path": schemas.TEXT})


class Inbox:
    """Staging area under ``path`` for log batches and their source file paths. A batch may be deleted once ingested."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._admitted = StoredTable(
            spark, files.join(path, "admitted"), _SEEN_FILES_SCHEMA
        )

    @property
    def parcels(self) -> str:
        """Glob matching all staging batches. Read it only after ``admit``, which overwrites a partially written batch."""
        return files.join(files.escape(self._path), "parcel-*")

    def admit(self, folder: str, logs_per_file: int | None = None) -> int:
        """Stage the non-hidden files under ``folder`` whose paths are new, and return their count.

        A file is read only when first seen, so it should be written under a hidden name and then renamed.
        """
        if files.is_committed(self._spark, self._next_parcel()):
            self._record_parcel()
        unseen_files = list_names(self._spark, folder).join(
            self._admitted.read(), "file_path", "left_anti"
        )
        new_files, metrics = checkpoint_with_metrics(unseen_files, files="count(*)")
        if metrics["files"] or files.exists(self._spark, self._next_parcel()):
            logs = as_log_table(read_files(with_details(new_files)))
            if logs_per_file:
                logs = logs.repartition(
                    max(math.ceil(metrics["files"] / logs_per_file), 1), "file_path"
                )
            writer = logs.write.options(
                maxRecordsPerFile=logs_per_file or 0, **files.SUCCESS_MARKER_OPTIONS
            )
            writer.parquet(self._next_parcel(), mode="overwrite")
            self._record_parcel()
            log.info("admitted %d new files from %s", metrics["files"], folder)
        return metrics["files"]

    def _next_parcel(self) -> str:
        return files.join(self._path, f"parcel-{self._admitted.next_step():06d}")

    def _record_parcel(self) -> None:
        """Mark a committed staging batch's files as seen. Also recovers from a crash right after the batch was written."""
        self._admitted.write(
            self._admitted.next_step(),
            read_back(self._spark, self._next_parcel(), _SEEN_FILES_SCHEMA),
        )
