"""Running sums and last non-null values over ordered groups of any size.

A window sorts each group in one task, which stalls a job when the data is skewed. Large groups are therefore split
into chunks of bounded size, indexed by ``stretch``. Each chunk is scanned independently, and a second, small window
over one summary row per chunk carries the results forward. When a check shows that no group can be large, a plain
window is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tricktally.functions.expressions import Expression, column, with_columns
from tricktally.operators.parallelism import shuffle_partitions, tasks_for
from tricktally.operators.quantiles import range_index, compute_upper_bounds
from tricktally.settings import STRETCH_ROWS, TASK_ROWS


@dataclass(frozen=True)
class Sequences:
    """Groups of rows ordered by a sort key that is non-null and unique within each group.

    ``stretch`` is the chunk index and must be non-decreasing in that order; ``None`` means that every group is small.
    """

    by: Sequence[str]
    order: Sequence[Expression]
    stretch: Column | None

    @classmethod
    def numbered(cls, df: DataFrame, by: Sequence[str], position_col: str) -> Sequences:
        """Create sequences for rows numbered from 0, such as a game's rounds. Eagerly reads ``position_col``."""
        chunk_size = STRETCH_ROWS.get(df.sparkSession)
        max_position = df.agg(F.max(position_col)).first()[0] or 0
        return cls(
            by,
            [position_col],
            (
                F.expr(f"{position_col} div {chunk_size}")
                if max_position >= chunk_size
                else None
            ),
        )

    @classmethod
    def by_quantiles(
        cls, df: DataFrame, by: Sequence[str], order: Sequence[str]
    ) -> Sequences:
        """Create sequences for any numeric sort key, chunked at quantiles of the first order column in ``df``."""
        num_chunks = math.ceil(df.count() / STRETCH_ROWS.get(df.sparkSession))
        return cls(
            by,
            order,
            (
                range_index(order[0], compute_upper_bounds(df, order[0], num_chunks))
                if num_chunks > 1
                else None
            ),
        )

    def within(self, *columns: str) -> Sequences:
        """Return a copy with ``columns`` added to the grouping key."""
        return replace(self, by=[*self.by, *columns])

    def backwards(self) -> Sequences:
        """Return a copy with the sort order reversed, so that a scan aggregates the following rows."""
        chunk_index = None if self.stretch is None else -self.stretch
        return replace(
            self, order=[-column(expr) for expr in self.order], stretch=chunk_index
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` in the shuffle and sort that ``scan`` already needs. Reads ``by`` to size the tasks."""
        if self.stretch is not None:
            return df.distinct()
        spark, by = df.sparkSession, list(self.by)
        group_sizes_df = df.groupBy(*by).agg(F.count("*").alias("_rows"))
        total_rows, max_group_rows = group_sizes_df.selectExpr(
            "coalesce(sum(_rows), 0)", "coalesce(max(_rows), 0)"
        ).first()
        if max_group_rows > (task_row_limit := TASK_ROWS.get(spark)):
            # Deduplicate groups that exceed the task row limit first. There are fewer such groups than tasks.
            skewed_keys_df = F.broadcast(
                group_sizes_df.filter(F.col("_rows") > task_row_limit)
            )
            df = df.join(skewed_keys_df, by, "left_anti").union(
                df.join(skewed_keys_df, by, "left_semi").distinct()
            )
        partitioned_df = df.repartition(
            max(shuffle_partitions(spark), tasks_for(spark, total_rows)), *by
        )
        # Duplicates tie in this sort order, so unlike ``distinct`` this needs no hash table of the task's rows.
        window = Window.partitionBy(*by).orderBy(
            *map(column, self.order), *df.drop(*by, *self.order).columns
        )
        is_first = F.row_number().over(window) == F.rank().over(window)
        return (
            partitioned_df.withColumn("_is_first", is_first)
            .filter("_is_first")
            .drop("_is_first")
        )

    def scan(
        self,
        df: DataFrame,
        sums: Mapping[str, Expression] | None = None,
        latest: Mapping[str, Expression] | None = None,
    ) -> DataFrame:
        """Add columns that aggregate the preceding rows in each group, *excluding the current row*.

        ``sums`` gives the running sum of an expression, or 0 if there are no preceding rows.
        ``latest`` gives the last non-null value of an expression, or null if there is none.
        """
        sums, latest = sums or {}, latest or {}
        order_cols = [column(expr) for expr in self.order]
        values_df = with_columns(df, **sums, **latest)
        if self.stretch is None:
            return _aggregate_preceding_rows(
                values_df,
                Window.partitionBy(*self.by).orderBy(*order_cols),
                sums,
                latest,
            )

        values_df = with_columns(values_df, _stretch=self.stretch, _is_row="true")
        summaries_df = values_df.groupBy(*self.by, "_stretch").agg(
            *(F.sum(name).alias(name) for name in sums),
            *(
                F.max_by(name, F.when(F.isnotnull(name), F.struct(*order_cols))).alias(
                    name
                )
                for name in latest
            ),
        )
        seeds_df = _aggregate_preceding_rows(
            summaries_df, Window.partitionBy(*self.by).orderBy("_stretch"), sums, latest
        )
        # A seed row aggregates all preceding chunks. Its order columns are null, so it sorts first in its chunk.
        seeded_df = values_df.unionByName(seeds_df, allowMissingColumns=True)
        scanned_df = _aggregate_preceding_rows(
            seeded_df,
            Window.partitionBy(*self.by, "_stretch").orderBy(*order_cols),
            sums,
            latest,
        )
        return scanned_df.filter("_is_row").drop("_stretch", "_is_row")


def _aggregate_preceding_rows(
    df: DataFrame, window: WindowSpec, sums: Iterable[str], latest: Iterable[str]
) -> DataFrame:
    """Replace the named columns with their sum, or their last non-null value, over the preceding rows."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return with_columns(
        df,
        **{
            name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
            for name in sums
        },
        **{
            name: F.last(name, ignorenulls=True).over(preceding_window)
            for name in latest
        },
    )
