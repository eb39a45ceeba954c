"""Split ordered groups into equal-sized blocks using each row's exact rank within its group.

Range partitioning sorts the rows without requiring any task to hold a whole group. Its boundaries are randomly
sampled, so they only determine a row's partition. The rank is deterministic: the row's offset in its partition plus
the number of rows of its group in earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.operators.lookup import LookupStrategy, total_bytes_sql
from tricktally.operators.parallelism import partitions_for
from tricktally.sources.scratch import checkpoint, checkpoint_with_metrics


def split_into_even_blocks(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], n_blocks_sql: str
) -> tuple[DataFrame, int]:
    """Add a zero-based ``block`` index in group and sort order, and return the result with the number of blocks.

    ``n_blocks_sql`` is a SQL expression for the number of blocks in a group of ``n_rows`` rows. No block is empty or
    spans two groups, and block sizes within a group differ by at most one row. Tied rows may fall in different blocks.
    """
    sorted_df = _partition_by_range(df, [*group_by, *order_by]).withColumn(
        "_group", F.struct(F.lit(0), *group_by)
    )
    # A span is one group's rows within one partition. The span count is at most partitions plus blocks.
    spans = (
        sorted_df.groupBy("_group", "_range")
        .agg(*to_aliased_columns(_first_row="min(_row)", size="count(*)"))
        .coalesce(1)
    )
    window = Window.partitionBy("_group")
    spans = with_columns(
        spans,
        n_rows=F.sum("size").over(window),
        _before=F.sum("size").over(window.orderBy("_range")) - F.col("size"),
    )
    spans = with_columns(
        spans, _blocks=f"least({n_blocks_sql}, n_rows)", _rows="n_rows"
    )
    spans = with_columns(
        spans,
        _blocks_so_far="sum(if(_before = 0, _blocks, 0)) OVER (ORDER BY _first_row)",
    )
    spans = spans.drop("size", "n_rows")
    spans, metrics = checkpoint_with_metrics(
        spans, blocks="coalesce(max(_blocks_so_far), 0)", size=total_bytes_sql(spans)
    )

    joined = LookupStrategy(sorted_df, ["_group", "_range"], metrics["size"]).join(
        spans
    )
    ranked = with_columns(joined, _rank="_row - _first_row + _before")
    block = to_aliased_columns(
        block="int(_blocks_so_far - _blocks + _rank * _blocks div _rows)"
    )
    return ranked.select(*df.columns, *block), metrics["blocks"]


def _partition_by_range(df: DataFrame, sort_key: list[str]) -> DataFrame:
    """Range-partition and sort the rows, adding a partition id (``_range``) and ``_row`` ids consecutive within it."""
    # The initial row id lets duplicate rows spread over several partitions. Both it and the sampled range boundaries
    # are non-deterministic, so checkpoint them to prevent recomputation.
    with_ids, metrics = checkpoint_with_metrics(
        with_columns(df, _row="monotonically_increasing_id()"), rows="count(*)"
    )
    partitioned = with_ids.repartitionByRange(
        partitions_for(df.sparkSession, metrics["rows"]), *sort_key, "_row"
    )
    sorted_df = partitioned.sortWithinPartitions(*sort_key)
    return checkpoint(
        with_columns(
            sorted_df,
            _range="spark_partition_id()",
            _row="monotonically_increasing_id()",
        )
    )
