"""Exact deduplication by Grace hashing (Kitsuregawa et al., 1983).

Records are hash-partitioned by content. A bucket that fits in memory is deduplicated with an open-addressing hash
table that compares full contents. A bucket that does not fit is spilled to the shared directory and repartitioned
with a different hash, until every bucket fits.

Hashing cannot split a group of duplicates, so records are pre-aggregated with the same hash table before spilling, one
buffer at a time, and only the top-ranked record for each content enters the next pass. This starts on the map side: a
text that makes up a third of the corpus is shuffled once per buffer rather than once per duplicate.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricktally.llm import arrays
from tricktally.llm.documents import CHUNK_BYTES, document_key, filter_kept_documents
from tricktally.llm.memory import releases_memory, small_batches
from tricktally.operators.parallelism import shuffle_partitions
from tricktally.sources.scratch import checkpoint, spill_files

BUCKET_BYTES = 16 << 20

# Memory used per record, excluding its content.
_RECORD_OVERHEAD_BYTES = 200
_DEDUP_SORT_KEYS = [
    ("chars", "descending"),
    ("doc_id", "ascending"),
    ("fingerprint", "ascending"),
    ("record", "ascending"),
]


def find_copies(
    docs: DataFrame,
    ignored: bytes = arrays.WHITESPACE,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``key`` for each row of ``docs``.

    Texts are duplicates if they match after removing the ``ignored`` ASCII characters; null is treated as empty. The
    text with the most characters is kept, with ties broken by smallest id, nulls last. Duplicate rows are counted
    individually, and exactly one row per group is kept. ``text_sha256`` is the digest of the normalised text. A task
    buffers about ``bucket_bytes`` of text at a time, or two texts if they exceed that limit.

    Texts are never truncated, other columns are ignored regardless of name, and empty input returns no rows.
    """
    spark = docs.sparkSession
    id_type = docs.select("doc_id").dtypes[0][1]
    schema = f"""record long, doc_id {id_type}, fingerprint long, chars long, digest binary, size long,
                 copies long, content binary, keeper long, keep_id {id_type}, settled boolean"""

    @releases_memory
    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffer, _ in _buffer_records(
            _build_records(batches, ignored), bucket_bytes
        ):
            yield from _deduplicate_buffer(buffer, settled=False)

    @releases_memory
    def deduplicate_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buffer, is_whole_bucket in _buffer_records(batches, bucket_bytes):
            yield from _deduplicate_buffer(buffer, settled=is_whole_bucket)

    fingerprint = document_key()["fingerprint"].alias("fingerprint")
    records = docs.select(
        F.monotonically_increasing_id().alias("record"), "doc_id", fingerprint, "text"
    )
    with small_batches(spark), spill_files(spark, "copies") as spill:
        levels = [spill(records.mapInArrow(pre_aggregate, schema))]
        while (
            pending_bytes := (
                pending := levels[-1].filter("record = keeper AND NOT settled")
            )
            .agg(F.sum("size"))
            .first()[0]
        ):
            n_partitions = shuffle_partitions(spark)
            n_buckets = n_partitions * math.ceil(
                2 * pending_bytes / bucket_bytes / n_partitions
            )
            bucket = F.expr(f"int(pmod(xxhash64({len(levels)}, digest), {n_buckets}))")
            partitioned = pending.withColumn("bucket", bucket).repartitionById(
                n_partitions, "bucket"
            )
            levels.append(
                spill(
                    partitioned.groupBy("bucket").applyInArrow(
                        deduplicate_bucket, schema
                    )
                )
            )

        decisions = levels.pop()
        while levels:
            decisions = _propagate_verdicts(levels.pop(), decisions)
        return checkpoint(
            decisions.selectExpr(
                "doc_id",
                "keep_id",
                "copies AS group_size",
                "record = keeper AS kept",
                "lower(hex(digest)) AS text_sha256",
                "struct(isnull(doc_id) AS unnamed, doc_id AS id, fingerprint) AS key",
            )
        )


def drop_copies(
    docs: DataFrame,
    ignored: bytes = arrays.WHITESPACE,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return the rows that ``find_copies`` keeps, with their original columns."""
    return filter_kept_documents(docs, find_copies(docs, ignored, bucket_bytes))


def find_first_occurrences(
    contents: list[bytes], hashes: list[int], order: Iterable[int]
) -> np.ndarray:
    """Return the index of each content's first occurrence in ``order``, using a hash table with linear probing."""
    slots = [-1] * (2 * len(contents) + 1)
    first_indices = np.empty(len(contents), np.int64)
    for index in order:
        slot = hashes[index] % len(slots)
        while slots[slot] >= 0 and contents[slots[slot]] != contents[index]:
            slot = (slot + 1) % len(slots)
        if slots[slot] < 0:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices


def _propagate_verdicts(level: DataFrame, next_level: DataFrame) -> DataFrame:
    """Assign each unresolved record the decision of its representative in ``next_level``.

    A representative covers at most one buffer of records, which bounds join skew.
    """
    record_columns = ["record", "doc_id", "fingerprint", "digest"]
    decision_columns = ["keeper", "keep_id", "copies"]
    unresolved = level.filter("NOT settled").select(
        *record_columns, F.col("keeper").alias("envoy")
    )
    resolved = unresolved.join(
        next_level.select(F.col("record").alias("envoy"), *decision_columns), "envoy"
    ).drop("envoy")
    return (
        level.filter("settled")
        .select(*record_columns, *decision_columns)
        .unionByName(resolved)
    )


def _build_records(
    batches: Iterable[pa.RecordBatch], ignored: bytes
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = arrays.filled(batch["text"])
        for row_slice in arrays.iter_batch_slices(
            pc.binary_length(texts).to_numpy(), CHUNK_BYTES
        ):
            contents = [
                text.translate(None, ignored)
                for text in texts[row_slice].cast(pa.large_binary()).to_pylist()
            ]
            yield pa.record_batch(
                {
                    **{
                        name: batch[name][row_slice]
                        for name in ("record", "doc_id", "fingerprint")
                    },
                    "chars": pc.utf8_length(texts[row_slice]),
                    "digest": [
                        hashlib.sha256(content).digest() for content in contents
                    ],
                    "size": [
                        len(content) + _RECORD_OVERHEAD_BYTES for content in contents
                    ],
                    "copies": [1] * len(contents),
                    "content": contents,
                }
            )


def _buffer_records(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[pa.Table, bool]]:
    """Yield buffers of about ``max_bytes``, each with a flag indicating whether it holds the entire input.

    A full buffer has at least two records, so every pass reduces the number of duplicates however large they are.
    """
    chunks = []
    buffered_bytes = 0
    n_records = 0
    is_only_buffer = True
    for batch in batches:
        sizes = batch["size"].to_numpy()
        for row_slice in arrays.iter_batch_slices(sizes, max_bytes // 8):
            if n_records >= 2 and buffered_bytes + sizes[row_slice].sum() > max_bytes:
                yield pa.Table.from_batches(chunks), False
                chunks = []
                buffered_bytes = 0
                n_records = 0
                is_only_buffer = False
            chunks.append(batch[row_slice])
            buffered_bytes = buffered_bytes + sizes[row_slice].sum()
            n_records = n_records + len(chunks[-1])
    if chunks:
        yield pa.Table.from_batches(chunks), is_only_buffer


def _deduplicate_buffer(load: pa.Table, settled: bool) -> Iterator[pa.RecordBatch]:
    """Map each record to the top-ranked record with the same content in the buffer.

    Content is retained only for records that need another pass.
    """
    hashes = [
        int.from_bytes(digest[:8], "little") for digest in load["digest"].to_pylist()
    ]
    keep_indices = find_first_occurrences(
        load["content"].to_pylist(),
        hashes,
        pc.sort_indices(load, _DEDUP_SORT_KEYS).to_pylist(),
    )
    group_sizes = np.zeros(len(load), np.int64)
    np.add.at(group_sizes, keep_indices, load["copies"].to_numpy())
    columns = {
        **{
            name: load[name]
            for name in ("record", "doc_id", "fingerprint", "chars", "digest", "size")
        },
        "copies": group_sizes[keep_indices],
        "content": load["content"],
        "keeper": load["record"].take(keep_indices),
        "keep_id": load["doc_id"].take(keep_indices),
        "settled": np.full(len(load), settled),
    }
    for batch in pa.table(columns).to_batches():
        null_mask = (batch["record"].to_numpy() != batch["keeper"].to_numpy()) | settled
        contents = batch["content"].take(
            pa.array(np.arange(len(batch)), mask=null_mask)
        )
        yield batch.set_column(list(columns).index("content"), "content", contents)
