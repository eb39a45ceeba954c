"""Prefix trie report: a single table with bounded row size, for comparing two runs or two corpora."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from tricktally.functions.expressions import to_aliased_columns
from tricktally.llm.prefix_trie import PrefixTrie

_REPORT_COLUMNS = [
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
]
# Ids of the conversations that end at a node are concatenated in chunks, each spanning 2 ** _RANGE_BITS ids.
_RANGE_BITS = 12
_DIGESTS_PER_BATCH = 10_000


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return one row per node, without its keys and with an ``ends_sha256`` of the conversations that end there.

    The digest covers their sorted, comma-separated ids, or the empty string if no conversation ends at the node.
    """
    digest = to_aliased_columns(
        ends_sha256="coalesce(lower(hex(digest)), sha2('', 256))"
    )
    return trie.nodes.join(_hash_terminal_ids(trie.ends), "node", "left").select(
        *_REPORT_COLUMNS, *digest, "n_ends"
    )


def _hash_terminal_ids(terminals: DataFrame) -> DataFrame:
    """Compute the SHA-256 ``digest`` of the ids of the conversations that end at each ``node``.

    Partial digests cannot be merged, so the ids are concatenated into bounded-size chunks in parallel, and the chunks
    are then streamed through the hash function in order.
    """

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for node, chunks in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256()
            for i, (_, joined_ids) in enumerate(chunks):
                hasher.update(b"," + joined_ids if i else joined_ids)
            yield {"node": node, "digest": hasher.digest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = iter_digests(batches)
        while rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows)

    chunks = terminals.groupBy(
        "node", *to_aliased_columns(stretch=f"shiftright(conv_id, {_RANGE_BITS})")
    ).agg(
        *to_aliased_columns(
            listed="binary(array_join(sort_array(collect_list(conv_id)), ','))"
        )
    )
    sorted_chunks = (
        chunks.repartition("node")
        .sortWithinPartitions("node", "stretch")
        .drop("stretch")
    )
    return sorted_chunks.mapInArrow(hash_partition, "node binary, digest binary")
