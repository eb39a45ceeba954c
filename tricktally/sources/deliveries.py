"""Read and write game results delivered as one dataset per split, skipping unreadable datasets."""

from __future__ import annotations

import json
import logging
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from tricktally import schemas
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.operators.lookup import lookup
from tricktally.sources import files
from tricktally.sources.inspection import (
    MISSING_REQUIRED_VALUES,
    INSPECTION_SCHEMA,
    inspect_files,
)
from tricktally.sources.legacy import as_games, normalise_legacy_columns
from tricktally.sources.literals import empty, create_local_dataframe
from tricktally.sources.stored import StoredTable
from tricktally.sources.tables import save

log = logging.getLogger(__name__)

# Dataset name used when the input path is itself a dataset: a single file or a directory of top-level part files.
_ROOT_DATASET = ""
_DATASET_SPLITS_SCHEMA = schemas.build_schema(
    {"dataset": schemas.TEXT, "split_no": schemas.INT}
)
_SKIPPED_SCHEMA = schemas.build_schema({"path": schemas.TEXT, "reason": schemas.TEXT})


@dataclass(frozen=True)
class Deliveries:
    """A directory's readable games, per-file validation results, and the reason for each skipped dataset."""

    games: DataFrame
    verdicts: DataFrame
    skipped: dict[str, str]
    all_skipped: bool = False

    def usable_games(self) -> DataFrame:
        """Return ``games`` for a job that overwrites its output. Raises ``SchemaError`` if all datasets were skipped."""
        if self.all_skipped:
            raise schemas.SchemaError(
                f"no readable game results among {', '.join(self.skipped)}"
            )
        return self.games

    def skipped_table(self) -> DataFrame:
        """Return ``skipped`` as a DataFrame with ``path`` and ``reason`` columns."""
        return create_local_dataframe(
            self.games.sparkSession, self.skipped.items(), _SKIPPED_SCHEMA
        )


def write_deliveries(games: DataFrame, base_path: str) -> DataFrame:
    """Write games partitioned by split, overwriting existing output. Large splits are written by multiple tasks."""
    return save(
        games.hint("rebalance", "split_no"), base_path, partition_by=["split_no"]
    )


def read_deliveries(spark: SparkSession, base_path: str) -> Deliveries:
    """Read the datasets directly under ``base_path``, or the single dataset at that path, as ``schemas.GAMES``.

    Each dataset is read in full or skipped, since a partial split would produce plausible but incorrect ratings.
    Outcome-only datasets, current or legacy, are numbered as splits 1, 2, ... in name order. Raises ``SchemaError``
    if a readable dataset has an unrelated schema, or if outcome-only datasets are mixed with numbered splits.

    All files are validated in one pass, and all valid datasets with the same layout are read in a single scan.
    """
    if not files.exists(spark, base_path):
        raise FileNotFoundError(f"no game results at {base_path}")
    if table := StoredTable.find(spark, base_path):
        return Deliveries(
            as_games(table.read(), 1, base_path), empty(spark, INSPECTION_SCHEMA), {}
        )

    inspection_df = inspect_files(spark, base_path, schemas.GAMES)
    datasets = _summarise_datasets(inspection_df, base_path)
    skipped = {
        _dataset_path(base_path, name): reason
        for name, summary in datasets.items()
        if (reason := _get_skip_reason(summary))
    }
    for path, reason in skipped.items():
        log.warning("skipping %s: %s", path, reason)

    by_layout = defaultdict(list)
    for summary in datasets.values():
        if not _get_skip_reason(summary):
            by_layout[summary.layouts[0], summary.in_split_folders].append(summary)
    scans = {
        _dataset_path(base_path, group[0].dataset): _scan(
            spark, base_path, group, len(datasets)
        )
        for group in by_layout.values()
    }
    split_no_flags = {"split_no" in scan.columns for scan in scans.values()}
    if split_no_flags == {False}:
        dataset_splits = create_local_dataframe(
            spark,
            ((name, split_no) for split_no, name in enumerate(datasets, start=1)),
            _DATASET_SPLITS_SCHEMA,
        )
        scans = {
            path: lookup(scan, dataset_splits, "dataset")
            for path, scan in scans.items()
        }
    game_dfs = [as_games(scan, 1, path) for path, scan in scans.items()]
    if len(split_no_flags) > 1:
        raise schemas.SchemaError(
            "outcomes without a split_no lie beside numbered splits, so their order is unknown"
        )
    games = reduce(DataFrame.union, game_dfs, empty(spark, schemas.GAMES))
    return Deliveries(
        games, inspection_df, skipped, all_skipped=bool(skipped) and not game_dfs
    )


def _summarise_datasets(
    inspection_df: DataFrame, base_path: str
) -> dict[str, Row | None]:
    """Aggregate file validation results by dataset, in name order. A dataset with no files maps to None."""
    spark = inspection_df.sparkSession
    with_paths = inspection_df.select(
        "*", *_parse_path_columns(spark, base_path, "file_path")
    )
    split_error_expr = f"if(contains(below, '/split_no=') AND folder_split IS NULL, '{MISSING_REQUIRED_VALUES}', NULL)"
    summaries = with_paths.groupBy("dataset").agg(
        *to_aliased_columns(
            entries="collect_set(entry)",
            layouts="collect_set(layout)",
            in_split_folders="bool_and(folder_split IS NOT NULL)",
            fault=f"min(substring_index(file_path, '/', -1) || ' ' || coalesce(fault, {split_error_expr}))",
        )
    )
    by_entry = {
        entry: summary for summary in summaries.collect() for entry in summary.entries
    }
    entries = sorted({*files.list_children(spark, base_path), *by_entry})
    return {
        by_entry[entry].dataset if entry in by_entry else entry: by_entry.get(entry)
        for entry in entries
    }


def _get_skip_reason(summary: Row | None) -> str | None:
    if summary is None:
        return "holds no data files"
    return summary.fault or (
        "its files differ in their columns" if len(summary.layouts) > 1 else None
    )


def _scan(
    spark: SparkSession, base_path: str, group: list[Row], n_datasets: int
) -> DataFrame:
    """Read datasets that share a layout, normalising legacy columns and adding ``dataset`` and any path-based split."""
    entries = (
        [_ROOT_DATASET]
        if len(group) == n_datasets
        else [entry for summary in group for entry in summary.entries]
    )
    reader = spark.read.schema(StructType.fromJson(json.loads(group[0].layouts[0])))
    # Files corrupted after validation must fail the job, regardless of session config, to avoid a partial dataset.
    reader = reader.options(ignoreCorruptFiles=False, recursiveFileLookup=True)
    raw_df = reader.parquet(
        *(files.escape(_dataset_path(base_path, entry)) for entry in entries)
    )
    normalised_df = normalise_legacy_columns(
        raw_df.select("*", *_parse_path_columns(spark, base_path, files.FILE_PATH_EXPR))
    )
    return (
        with_columns(normalised_df, split_no="folder_split")
        if group[0].in_split_folders
        else normalised_df
    )


def _parse_path_columns(
    spark: SparkSession, base_path: str, file_path_expr: str
) -> list[Column]:
    """Parse a file path into its relative path (``below``), top-level ``entry``, ``dataset`` and ``folder_split``."""
    relative_path = f"substr({file_path_expr}, {len(files.qualify_path(spark, base_path).rstrip('/')) + 1})"
    entry = f"split_part({relative_path}, '/', 2)"
    return to_aliased_columns(
        below=relative_path,
        entry=entry,
        dataset=f"if({relative_path} RLIKE '^/part-[^/]*$', '{_ROOT_DATASET}', {entry})",
        folder_split=f"try_cast(regexp_extract({relative_path}, '/split_no=(-?[0-9]+)/') AS int)",
    )


def _dataset_path(base_path: str, name: str) -> str:
    return base_path if name == _ROOT_DATASET else files.join(base_path, name)
