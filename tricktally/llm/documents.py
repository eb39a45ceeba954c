"""Shared helpers for document tables: row keys, filtering, sampling and annotation."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tricktally.functions.expressions import to_aliased_columns
from tricktally.llm.arrays import iter_batch_slices
from tricktally.llm.memory import releases_memory
from tricktally.operators.lookup import lookup_computed
from tricktally.operators.sequences import Sequences
from tricktally.settings import Setting
from tricktally.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    new_scratch_path,
)

# Bytes of text a task processes at a time. Its working arrays are roughly a dozen times larger.
CHUNK_BYTES = 1 << 19
# Maximum number of 64-bit words in the Bloom filter that keeps unaffected documents out of a shuffle.
# Allow one word per six affected documents.
FILTER_WORDS = Setting("spark.tricktally.filterWords", 1 << 18)
# Per-row overhead added to the text size, so that chunks of very short texts stay bounded too.
_ROW_BYTES = 64
# Deterministically picks one row per group, regardless of column types.
_ANY_ROW = "min_by(row, xxhash64(string(row)))"


def document_key(*extra_columns: str) -> Column:
    """Build a document key that sorts by ``doc_id`` with nulls last.

    A hash of the text and any ``extra_columns`` distinguishes rows with duplicate or null ids.
    """
    fingerprint = F.xxhash64("text", *extra_columns).alias("fingerprint")
    return F.struct(
        F.isnull("doc_id").alias("unnamed"), F.col("doc_id").alias("id"), fingerprint
    )


def aggregate_by_key(
    keyed_df: DataFrame, join_df: DataFrame, **aggregates: str
) -> DataFrame:
    """Aggregate rows by document ``key`` so that a later join with ``join_df`` can reuse the partitioning.

    A key read back from storage has nullable fields. If nullability differs between the sides, Spark shuffles again.
    """
    typed_df = keyed_df.withColumn(
        "key", F.col("key").cast(join_df.schema["key"].dataType)
    )
    return typed_df.groupBy("key").agg(*to_aliased_columns(**aggregates))


def prefilter_by_keys(keyed_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop most rows whose ``key`` is not in the materialised ``keys_df`` before a join, without shuffling them."""
    return _with_filter_match(keyed_df, keys_df).where("suspected").drop("suspected")


def join_documents(keys_df: DataFrame, docs: DataFrame, key: Column) -> DataFrame:
    """Join each ``key`` to its full ``row`` from ``docs``, deduplicating ``docs`` by key first."""
    return aggregate_by_key(_to_keyed_rows(docs, key), keys_df, row=_ANY_ROW).join(
        keys_df, "key"
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return one row per kept document. ``decisions`` holds the ``key`` and ``kept`` flag of every row.

    Most rows bypass the shuffle. Only those that may be dropped or duplicated are shuffled and looked up.
    """
    by_key = decisions.groupBy("key").agg(
        *to_aliased_columns(kept="max(kept)", rows="count(*)")
    )
    affected_keys = checkpoint(by_key.where("rows > 1 OR NOT kept"))
    flagged = _with_filter_match(_to_keyed_rows(docs, document_key()), affected_keys)
    candidates = aggregate_by_key(
        flagged.where("suspected"), affected_keys, row=_ANY_ROW
    )
    retained = candidates.join(affected_keys.where("NOT kept"), "key", "left_anti")
    return (
        flagged.where("NOT suspected")
        .select("row")
        .union(retained.select("row"))
        .select("row.*")
    )


def with_positions(docs: DataFrame) -> DataFrame:
    """Add each row's zero-based ``position`` in a Parquet table, with files ordered by name.

    Only one row per file is shuffled. A DataFrame that is not file-backed is written to Parquet first.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        docs.write.parquet(
            scratch_path := new_scratch_path(docs.sparkSession, "numbered")
        )
        docs = docs.sparkSession.read.schema(docs.schema).parquet(scratch_path)
        metadata = docs.metadataColumn("_metadata")
    columns = to_aliased_columns(
        row=F.struct("*"),
        file=F.xxhash64(metadata.file_path),
        path=metadata.file_path,
        index=metadata.row_index,
    )
    rows = docs.select(*columns)
    file_row_counts = rows.groupBy("file").agg(
        *to_aliased_columns(path="min(path)", rows="max(index) + 1")
    )
    offsets = Sequences([], ["length(path)", "path"], None).scan(
        file_row_counts, sums={"offset": "rows"}
    )
    with_offsets = lookup_computed(rows, offsets.select("file", "offset"), "file")
    return with_offsets.select(
        F.col("row").withField("position", F.expr("offset + index")).alias("row")
    ).select("row.*")


def _with_filter_match(keyed_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add a ``suspected`` flag that is true for every ``key`` in ``keys_df``, with possible false positives.

    Broadcasts a bounded, single-hash Bloom filter of the ids. A saturated filter simply matches every row.
    """
    bit_columns = to_aliased_columns(
        word=f"pmod(shiftright(xxhash64(key.id), 6), {FILTER_WORDS.get(keyed_df.sparkSession)})",
        bit="shiftleft(1L, int(xxhash64(key.id) & 63))",
    )
    bloom_filter = (
        keys_df.select(*bit_columns)
        .groupBy("word")
        .agg(*to_aliased_columns(bits="bit_or(bit)"))
    )
    probed = keyed_df.select("*", *bit_columns).join(
        F.broadcast(bloom_filter), "word", "left"
    )
    return probed.select(
        *keyed_df.columns, *to_aliased_columns(suspected="coalesce(bits, 0) & bit != 0")
    )


def _to_keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Return the ``text`` and label columns of up to ``max_rows`` documents, sampled by a hash of ``doc_id``.

    Label rows containing a null are ignored. If an id has several labels or texts, the maximum is used.
    """
    label_columns = [name for name in labels.columns if name != "doc_id"]
    labels = labels.withColumn(
        "doc_id", F.col("doc_id").cast(docs.select("doc_id").schema[0].dataType)
    ).dropna()
    sample_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2.0**53
    # Shuffle only the rows with the lowest sample keys. The fraction grows only if most labels have no document.
    fraction = (2 * max_rows + 100) / max(labels.count(), 1)
    while True:
        candidates = (
            labels.where(sample_key < fraction)
            .groupBy("doc_id")
            .agg(*(F.max(name).alias(name) for name in label_columns))
        )
        candidates = candidates.join(
            docs.where(sample_key < fraction).select("doc_id").distinct(), "doc_id"
        )
        sampled, metrics = checkpoint_with_metrics(
            candidates.orderBy(sample_key, "doc_id").limit(max_rows), rows="count(*)"
        )
        if metrics["rows"] == max_rows or fraction >= 1:
            break
        fraction *= 8
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled), "doc_id")
    return (
        texts.groupBy("doc_id", *label_columns)
        .agg(F.coalesce(F.max("text"), F.lit("")).alias("text"))
        .drop("doc_id")
    )


def collect_examples(examples: DataFrame, *columns: str) -> pa.Table:
    """Collect ``columns`` of a bounded sample, sorted by an added ``text_hash`` so that training is reproducible."""
    table = examples.select(F.xxhash64("text").alias("text_hash"), *columns).toArrow()
    return table.sort_by(
        [
            (field.name, "ascending")
            for field in table.schema
            if not pa.types.is_nested(field.type)
        ]
    )


def annotate(
    df: DataFrame,
    function: Callable[..., Sequence],
    inputs: Sequence[Column | str],
    output_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` by applying ``function`` to Arrow arrays of the ``inputs``.

    Only the inputs are sent to Python. They are chunked by the size of the first input, a text or list column.
    """
    schema = StructType.fromDDL(output_ddl)
    fields = list(to_arrow_type(schema))

    @releases_memory
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch.flatten()
            length_fn = (
                pc.list_value_length
                if pa.types.is_nested(arrays[0].type)
                else pc.binary_length
            )
            for row_slice in iter_batch_slices(
                length_fn(arrays[0]).fill_null(0).to_numpy() + _ROW_BYTES, chunk_bytes
            ):
                results = function(*(array[row_slice] for array in arrays))
                columns = [
                    pa.array(result).cast(field.type)
                    for result, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for a filter on its result.
    udf_result = F.arrow_udf(apply, schema).asNondeterministic()(F.struct(*inputs))
    temp_column = unused_column_name(df)
    return (
        df.withColumn(temp_column, udf_result)
        .withColumns({name: F.col(temp_column)[name] for name in schema.names})
        .drop(temp_column)
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return "_" * (max(map(len, df.columns)) + 1)
