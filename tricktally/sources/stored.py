"""A log-structured Parquet table updated through numbered, atomic commits called *steps*.

Parquet files are immutable, and an in-place overwrite loses the table if the job fails midway. Each step therefore
writes its changes to a new delta directory, which becomes visible only once committed. Replaying a committed step is
a no-op, so merges and streams can be restarted safely. Concurrent writers are not supported.

Every sixteenth step compacts the previous fifteen directories, and likewise at each higher *level*. This keeps write
amplification to a few rewrites per row, and readers open only a few dozen directories. Superseded directories are no
longer read; ``obsolete`` lists them for the storage retention policy.

Large tables are partitioned, for example by game id range, with one subdirectory per partition. Lookups list and read
only the matching partitions, so the cost of a batch depends on the data it touches, not on the table's history.
Each step directory computes range boundaries from its own rows and saves them in a sidecar file, so partitions are
balanced for any id distribution, and compaction rebalances them.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tricktally.functions.expressions import with_columns
from tricktally.operators.lookup import lookup, lookup_computed
from tricktally.operators.parallelism import tasks_for
from tricktally.operators.quantiles import range_index, compute_upper_bounds
from tricktally.schemas import LONG, build_schema
from tricktally.settings import PART_ROWS, TASK_ROWS
from tricktally.sources import files
from tricktally.sources.literals import empty
from tricktally.sources.scratch import checkpoint, spill_files

# Row metadata: the step of the row's directory, a tombstone flag, and whether compaction carried the row forward.
_METADATA_SCHEMA = build_schema(
    {"_step": LONG, "_removed": BooleanType(), "_carried": BooleanType()}
)
_BOUNDARIES_FILE = "_limits.json"
_MIN_RANGES = 16


@dataclass(frozen=True)
class RangePartitioning:
    """Range partitioning on a numeric column, with boundaries computed from the data."""

    column: str


# Game ids increase over time, so the games in a batch usually fall in a narrow id range.
GAME_ID_PARTITIONING = RangePartitioning("game_id")


def week_number_expr(time_expr: str) -> str:
    """Return a SQL expression for the epoch week number of a date or timestamp, for use as a table's ``part``."""
    return f"floor(unix_date(CAST({time_expr} AS date)) / 7)"


class _StepFolder(NamedTuple):
    step: int
    level: int

    def under(self, path: str) -> str:
        return files.join(path, f"step-{self.step:06d}-level-{self.level}")


@dataclass(frozen=True)
class StoredTable:
    """A versioned table. Steps upsert by ``key``, replacing all earlier rows per key, or append if there is no key.

    ``part`` is a ``RangePartitioning`` or an integer SQL expression. It must derive from the key and never change.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str] = ()
    folders_per_merge: int = 16
    part: RangePartitioning | str | None = None

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> StoredTable | None:
        """Load the table at ``path``, reading its schema and key from its files. Return None if there is no table."""
        committed_dirs = _list_committed_folders(spark, path)
        if not committed_dirs:
            return None
        file_schema = spark.read.parquet(
            committed_dirs[-1].under(path), recursiveFileLookup=True
        ).schema
        data_schema = StructType(
            [field for field in file_schema if field.name not in _METADATA_SCHEMA.names]
        )
        return cls(spark, path, data_schema, file_schema["_step"].metadata["key"])

    def steps(self) -> list[int]:
        """Return the committed step numbers in ascending order."""
        return [
            step_dir.step for step_dir in _list_committed_folders(self.spark, self.path)
        ]

    def next_step(self) -> int:
        """Return the step number that follows the last committed step."""
        return max(self.steps(), default=-1) + 1

    def obsolete(self) -> list[str]:
        """Return the directories that are no longer needed by ``read`` or by a replay of the last step."""
        retained_dirs = {*self._live(), *self._live(before=self.next_step() - 1)}
        return [
            step_dir.under(self.path)
            for step_dir in _list_committed_folders(self.spark, self.path)
            if step_dir not in retained_dirs
        ]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot prior to step ``before``. A replayed step must use the latter."""
        return self._rows(self._newest(self._live(before)))

    def rows_of(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the snapshot rows matching ``keys_df``, whose columns must be key columns that determine the partition."""
        live_dirs = self._live(before)
        if not live_dirs:
            return empty(self.spark, self.schema)
        candidates_df, distinct_keys_df = self._near(live_dirs, keys_df)
        return lookup(
            candidates_df, distinct_keys_df, distinct_keys_df.columns, "left_semi"
        ).select(*self.schema.names)

    def written(self, step: int) -> DataFrame:
        """Return the rows written by a committed step, provided its directory still exists."""
        step_dirs = [
            step_dir
            for step_dir in _list_committed_folders(self.spark, self.path)
            if step_dir.step == step
        ]
        return self._rows(self._scan(step_dirs).filter("NOT _carried"))

    def write(
        self, step: int, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``removed`` and write ``rows``. This is a no-op if the step is already committed."""
        live_dirs = self._live()
        if live_dirs and step <= live_dirs[-1].step:
            if step in self.steps():
                return
            raise ValueError(
                f"step {step} comes too late: {self.path} is already at step {live_dirs[-1].step}"
            )
        output_df = with_columns(
            rows.select(*self.schema.names), _removed="false", _carried="false"
        )
        if removed is not None:
            tombstones_df = with_columns(
                removed.select(*self.key), _removed="true", _carried="false"
            )
            output_df = output_df.unionByName(tombstones_df, allowMissingColumns=True)

        level = 0
        while (
            sum(step_dir.level == level for step_dir in live_dirs)
            == self.folders_per_merge - 1
        ):
            level += 1
        dirs_to_compact = [step_dir for step_dir in live_dirs if step_dir.level < level]
        if dirs_to_compact:
            carried_df = with_columns(
                self._newest(dirs_to_compact), _carried="true"
            ).drop("_step")
            if self.key:
                carried_df = lookup_computed(
                    carried_df,
                    output_df.select(*self.key).distinct(),
                    self.key,
                    "left_anti",
                )
            output_df = output_df.unionByName(carried_df)
        if dirs_to_compact == live_dirs:
            output_df = output_df.filter("NOT _removed")
        step_column = (
            F.lit(step).cast("bigint").alias("_step", metadata={"key": list(self.key)})
        )
        self._store(
            output_df.select("*", step_column),
            _StepFolder(step, level).under(self.path),
        )

    def add_unseen(self, step: int, rows: DataFrame) -> DataFrame:
        """Deduplicate ``rows``, append those not already in the table, and return the appended rows."""
        incoming_df = rows.select(*self.schema.names)
        live_dirs = self._live(step)
        if live_dirs:
            existing_df, distinct_df = self._near(live_dirs, incoming_df)
            self.write(step, distinct_df.subtract(existing_df))
        else:
            self.write(step, incoming_df.distinct())
        return self.written(step)

    def _store(self, df: DataFrame, output_path: str) -> None:
        if self.part is None:
            df.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(
                output_path, mode="overwrite"
            )
            return
        if isinstance(self.part, RangePartitioning):
            with spill_files(self.spark, "step") as spill:
                staged_df = spill(df)
                n_rows = staged_df.count()
                n_ranges = max(
                    math.ceil(n_rows / PART_ROWS.get(self.spark)), _MIN_RANGES
                )
                boundaries = compute_upper_bounds(staged_df, self.part.column, n_ranges)
                n_tasks = (
                    tasks_for(self.spark, n_rows)
                    if n_rows > n_ranges * TASK_ROWS.get(self.spark)
                    else None
                )
                self._store_parts(
                    staged_df,
                    range_index(self.part.column, boundaries),
                    output_path,
                    n_tasks,
                )
            files.write_bytes(
                self.spark,
                files.join(output_path, _BOUNDARIES_FILE),
                json.dumps(boundaries).encode(),
            )
        else:
            self._store_parts(df, F.expr(self.part), output_path)
        files.mark_committed(self.spark, output_path)

    def _store_parts(
        self,
        df: DataFrame,
        partition_expr: Column,
        output_path: str,
        n_tasks: int | None = None,
    ) -> None:
        """Write partitioned output. Each task sorts all it writes, so oversized ranges are split across ``n_tasks``."""
        if n_tasks is None:
            partitioned_df = with_columns(df, part=partition_expr).hint(
                "rebalance", "part"
            )
        else:
            # The row id spreads skewed values across tasks. It is stable across retries for rows read from files.
            indexed_df = with_columns(df, _row="monotonically_increasing_id()")
            partitioned_df = with_columns(
                indexed_df.repartitionByRange(n_tasks, self.part.column, "_row").drop(
                    "_row"
                ),
                part=partition_expr,
            )
        writer = partitioned_df.write.partitionBy("part")
        writer.options(**files.NO_SUCCESS_MARKER_OPTIONS).parquet(
            output_path, mode="overwrite"
        )
        if not files.list_children(self.spark, output_path):
            # An empty partitioned write produces no files, but ``find`` needs one to infer the schema.
            df.limit(0).write.options(**files.NO_SUCCESS_MARKER_OPTIONS).parquet(
                output_path, mode="append"
            )

    def _near(
        self, live_dirs: list[_StepFolder], keys_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the stored rows in the partitions that ``keys_df`` maps to, and the deduplicated ``keys_df``."""
        distinct_keys_df = checkpoint(keys_df.distinct())
        partitions = {}
        if partition_exprs := {
            step_dir: expr
            for step_dir in live_dirs
            if (expr := self._part_in(step_dir)) is not None
        }:
            partition_ids = distinct_keys_df.agg(
                *(
                    F.collect_set(expr).alias("parts")
                    for expr in partition_exprs.values()
                )
            ).first()
            partitions = {
                step_dir: {f"part={partition_id}" for partition_id in ids}
                for step_dir, ids in zip(partition_exprs, partition_ids)
            }
        return self._rows(self._newest(live_dirs, partitions)), distinct_keys_df

    def _part_in(self, step_dir: _StepFolder) -> Column | None:
        """Return the partition expression for a step directory, or None if it is unknown and a full scan is needed."""
        if not isinstance(self.part, RangePartitioning):
            return None if self.part is None else F.expr(self.part)
        path = files.join(step_dir.under(self.path), _BOUNDARIES_FILE)
        if not files.exists(self.spark, path):
            return None
        return range_index(
            self.part.column, json.loads(files.read_bytes(self.spark, path))
        )

    def _newest(
        self,
        step_dirs: list[_StepFolder],
        partitions: Mapping[_StepFolder, set[str]] | None = None,
    ) -> DataFrame:
        """Return each key's rows from its latest step. The oldest directory is the largest and is scanned only once."""
        if not self.key or len(step_dirs) <= 1:
            return self._scan(step_dirs, partitions)
        base_df = self._scan(step_dirs[:1], partitions)
        deltas_df = self._scan(step_dirs[1:], partitions)
        latest_steps_df = checkpoint(
            deltas_df.groupBy(*self.key).agg(F.max("_step").alias("_step"))
        )
        if len(step_dirs) > 2:
            deltas_df = lookup(
                deltas_df, latest_steps_df, latest_steps_df.columns, "left_semi"
            )
        return lookup(
            base_df, latest_steps_df.select(*self.key), self.key, "left_anti"
        ).unionByName(deltas_df)

    def _rows(self, df: DataFrame) -> DataFrame:
        return df.filter("NOT _removed").select(*self.schema.names)

    def _scan(
        self,
        step_dirs: list[_StepFolder],
        partitions: Mapping[_StepFolder, set[str]] | None = None,
    ) -> DataFrame:
        file_schema = StructType([*self.schema.fields, *_METADATA_SCHEMA.fields])
        paths = []
        for step_dir in step_dirs:
            path = step_dir.under(self.path)
            if partitions and step_dir in partitions:
                paths += [
                    files.join(path, name)
                    for name in partitions[step_dir]
                    & {*files.list_children(self.spark, path)}
                ]
            else:
                paths.append(path)
        if not paths:
            return empty(self.spark, file_schema)
        return self.spark.read.schema(file_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _live(self, before: int | None = None) -> list[_StepFolder]:
        """Return the committed step directories that have not been superseded by compaction."""
        live_dirs = []
        for step_dir in _list_committed_folders(self.spark, self.path):
            if before is None or step_dir.step < before:
                live_dirs = [
                    *(
                        earlier_dir
                        for earlier_dir in live_dirs
                        if earlier_dir.level >= step_dir.level
                    ),
                    step_dir,
                ]
        return live_dirs


def _list_committed_folders(spark: SparkSession, path: str) -> list[_StepFolder]:
    names = files.list_committed_children(spark, path, "step-[0-9]*-level-[0-9]*")
    return sorted(_StepFolder(*map(int, re.findall("[0-9]+", name))) for name in names)
