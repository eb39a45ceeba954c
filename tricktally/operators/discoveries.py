"""False discovery rate control for large-scale multiple testing (Benjamini and Hochberg, 1995)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.sources.scratch import checkpoint_with_metrics

_BINS_PER_DECADE = 50


def with_q_value(tests: DataFrame) -> DataFrame:
    """Add a ``q_value`` for each ``p_value``: the lowest false discovery rate at which the test is significant.

    To avoid a global sort, ranks come from a fine-grained log-scale histogram with a bounded number of bins.
    Each test uses the largest p-value in its bin, so q-values are overestimated by at most five percent.
    """
    binned = with_columns(
        tests, _bin=f"ceil({_BINS_PER_DECADE} * log10(greatest(p_value, 1e-300D)))"
    )
    binned, metrics = checkpoint_with_metrics(binned, tests="count(*)")
    bins = binned.groupBy("_bin").agg(
        *to_aliased_columns(tests="count(*)", weakest="max(p_value)")
    )
    bins = with_columns(
        bins,
        rate=F.col("weakest")
        * metrics["tests"]
        / F.sum("tests").over(Window.orderBy("_bin")),
    )
    q_values = bins.select(
        "_bin", F.min("rate").over(Window.orderBy(F.desc("_bin"))).alias("q_value")
    )
    return binned.join(F.broadcast(q_values), "_bin").drop("_bin")
