"""Skew-aware joins between a fact table and a lookup table with one row per join key.

The house bot plays at 40% of game tables, so a plain shuffle join on the player would send all its rows to one task.
The lookup table is broadcast if its measured size is within the session's broadcast threshold. Otherwise both sides
are shuffled, and each skewed key is salted in proportion to its share of the fact rows. Spark's own skew join
optimisation is not enough here, since it is skipped when a side is aggregated or the output partitioning is reused.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from tricktally.operators.parallelism import shuffle_partitions
from tricktally.settings import get_size_in_bytes
from tricktally.sources.scratch import checkpoint, checkpoint_with_metrics

# Skewed keys are split into salt buckets, sized so that this many fill an average partition.
_SALT_BUCKETS_PER_PARTITION = 4


class LookupStrategy:
    """A broadcast or salted join, chosen once by lookup table size and reusable for same-sized tables, as in a loop."""

    def __init__(self, facts: DataFrame, key: str | Sequence[str], table_bytes: int):
        self._facts = facts
        self._key = [key] if isinstance(key, str) else list(key)
        can_broadcast = table_bytes <= broadcast_limit(facts.sparkSession)
        self._frequent = None if can_broadcast else _find_skewed_keys(facts, self._key)

    def join(self, table: DataFrame, how: str = "left") -> DataFrame:
        """Join the fact table with ``table``; ``how`` is left, inner, left_semi or left_anti."""
        if self._frequent is None:
            return self._facts.join(F.broadcast(table), self._key, how)
        # Salting by input partition is deterministic on retry and, unlike a row hash, also spreads exact duplicates.
        salted_facts = self._salted(
            self._facts, "spark_partition_id() % coalesce(_pieces, 1)"
        )
        replicated_table = self._salted(
            table, "explode(sequence(0, coalesce(_pieces, 1) - 1))"
        )
        return salted_facts.join(replicated_table, [*self._key, "_salt"], how).drop(
            "_salt"
        )

    def _salted(self, df: DataFrame, salt_sql: str) -> DataFrame:
        with_bucket_counts = df.join(F.broadcast(self._frequent), self._key, "left")
        return with_bucket_counts.withColumn("_salt", F.expr(salt_sql)).drop("_pieces")


def lookup(
    facts: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a materialized ``table`` with one row per key. The table is scanned twice, first to measure its size."""
    return LookupStrategy(facts, key, measure_bytes(table)).join(table, how)


def lookup_computed(
    facts: DataFrame, table: DataFrame, key: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join like ``lookup``, for a table that is expensive to compute: it is checkpointed and measured in one pass."""
    checkpointed, table_bytes = checkpoint_with_size(table)
    return LookupStrategy(facts, key, table_bytes).join(checkpointed, how)


def checkpoint_with_size(table: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the table and return it with its size in bytes."""
    checkpointed, metrics = checkpoint_with_metrics(table, size=total_bytes_sql(table))
    return checkpointed, metrics["size"]


def measure_bytes(table: DataFrame) -> int:
    """Scan the table and return its size in bytes."""
    return table.selectExpr(total_bytes_sql(table)).first()[0]


def total_bytes_sql(table: DataFrame) -> str:
    """Build a SQL aggregate expression for the total size of the table's rows in bytes."""
    size_exprs = (
        (
            f"16L + coalesce(octet_length(string(`{field.name}`)), 0)"
            if isinstance(field.dataType, (StringType, ArrayType, MapType, StructType))
            else "8L"
        )
        for field in table.schema
    )
    return f"coalesce(sum({' + '.join(size_exprs)}), 0)"


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    return get_size_in_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def _find_skewed_keys(facts: DataFrame, key: list[str]) -> DataFrame:
    """Find the keys that need more than one salt bucket (``_pieces``).

    There are fewer such keys than total buckets, so the result is safe to broadcast.
    """
    n_buckets = _SALT_BUCKETS_PER_PARTITION * shuffle_partitions(facts.sparkSession)
    counts = facts.groupBy(*key).agg(F.count("*").alias("_rows"))
    counts, metrics = checkpoint_with_metrics(counts, total="coalesce(sum(_rows), 1)")
    buckets_per_key = counts.selectExpr(
        *key, f"int(ceil(_rows / {metrics['total']} * {n_buckets})) AS _pieces"
    )
    return checkpoint(buckets_per_key.filter("_pieces > 1"))
