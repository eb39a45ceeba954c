"""Encode a corpus as word ids without holding the full vocabulary in any one process.

Each task splits its texts into single-language *shards* of bounded size and dictionary-encodes each shard locally.
The dictionaries are then merged in a shuffle, in which even the most frequent word has only one row per shard. Words
that meet the minimum count get near-contiguous global ids, so that they pack compactly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tricktally.functions.expressions import with_columns
from tricktally.llm import arrays
from tricktally.llm.documents import CHUNK_BYTES
from tricktally.operators.parallelism import shuffle_partitions

UNDETERMINED = "und"

# Delimiters that end a text segment (a "piece"), and delimiters that only end a word.
_PIECE_ENDS = b".,;:!?\n\v\f\r"
_WORD_ENDS = b" \t"
_ENDS_PIECE = np.array([byte in _PIECE_ENDS for byte in range(256)])
_IN_WORD = np.array([byte not in _PIECE_ENDS + _WORD_ENDS for byte in range(256)])
_SHARD_SCHEMA = "lang string, n_words long, numbers binary, opens_piece binary, words array<string>, counts array<long>"


def split_into_shards(docs: DataFrame, words_per_shard: int) -> DataFrame:
    """Return one row per ``shard``, with its dictionary (``words`` and ``counts``) and its encoded text.

    Each word is encoded as a dictionary index plus a bit marking whether it starts a segment. Materialize the result
    before using it.
    """

    def shard_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = defaultdict(list)
        word_counts = defaultdict(int)
        for lang, texts in _chunks_by_language(batches):
            buffers[lang].append(_tokenize(texts))
            word_counts[lang] += len(buffers[lang][-1][0])
            while sum(word_counts.values()) >= words_per_shard:
                largest_lang = max(word_counts, key=word_counts.get)
                del word_counts[largest_lang]
                yield _build_shard(largest_lang, buffers.pop(largest_lang))
        yield from (
            _build_shard(lang, chunks)
            for lang, chunks in buffers.items()
            if word_counts[lang]
        )

    texts = docs.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text")
    return with_columns(
        texts.mapInArrow(shard_partition, _SHARD_SCHEMA),
        shard="monotonically_increasing_id()",
    )


def decode_shard(shard: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode a stored shard into its words' dictionary indices and a mask of the words that start a segment."""
    indices = np.frombuffer(shard["numbers"][0].as_buffer(), "<i4")
    bits = np.frombuffer(shard["opens_piece"][0].as_buffer(), np.uint8)
    return indices, np.unpackbits(bits, count=len(indices)).view(bool)


def assign_word_ids(shards: DataFrame, min_count: int) -> DataFrame:
    """Map each ``shard`` and dictionary index (``number``) to a global ``id``, for words that meet ``min_count``.

    One row per id also carries the ``lang``, the ``word`` and its corpus-wide ``count``.
    """
    n_buckets = shuffle_partitions(shards.sparkSession)
    entries = shards.selectExpr(
        "shard", "lang", "posexplode(arrays_zip(words, counts)) AS (number, entry)"
    )
    entries = entries.selectExpr(
        "shard", "number", "lang", "entry.words AS word", "entry.counts AS count"
    )
    entries = with_columns(
        entries, bucket=f"int(pmod(xxhash64(lang, word), {n_buckets}))"
    )
    word_window = Window.partitionBy("bucket").orderBy("word", "lang")
    with_counts = with_columns(
        entries.repartitionById(n_buckets, "bucket"),
        count=F.sum("count").over(
            word_window.rangeBetween(Window.currentRow, Window.currentRow)
        ),
    )
    with_ids = with_columns(
        with_counts.filter(F.col("count") >= min_count),
        id=(F.dense_rank().over(word_window) - 1).cast("long") * n_buckets
        + F.col("bucket"),
        is_first=F.rank().over(word_window) == F.row_number().over(word_window),
    )
    metadata_exprs = (
        f"if(is_first, {name}, NULL) AS {name}" for name in ("lang", "word", "count")
    )
    return with_ids.selectExpr("shard", "number", "id", *metadata_exprs)


def _chunks_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = arrays.filled(batch["text"].filter(pc.equal(batch["lang"], lang)))
            for row_slice in arrays.iter_batch_slices(
                pc.binary_length(texts).to_numpy(), CHUNK_BYTES
            ):
                yield lang.as_py(), texts[row_slice]


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased words of the texts and a mask of the words that start a segment."""
    data, offsets = arrays.to_utf8_buffers(pc.ascii_lower(texts))
    in_word = _IN_WORD[data]
    starts, ends, _ = arrays.find_word_spans(in_word, offsets)
    starts_segment = np.zeros(len(starts) + 1, bool)
    for boundaries in (offsets, np.flatnonzero(_ENDS_PIECE[data])):
        starts_segment[np.searchsorted(starts, boundaries)] = True
    return (
        arrays.to_binary_array(data[in_word], arrays.run_offsets(ends - starts)).cast(
            pa.binary()
        ),
        starts_segment[:-1],
    )


def _build_shard(
    lang: str, chunks: list[tuple[pa.Array, np.ndarray]]
) -> pa.RecordBatch:
    words, starts_segment = zip(*chunks)
    encoded = pa.chunked_array(words).dictionary_encode().chunks
    indices = np.concatenate([chunk.indices for chunk in encoded])
    dictionary = encoded[-1].dictionary
    dictionary_size = np.array([len(dictionary)])
    return pa.record_batch(
        {
            "lang": [lang],
            "n_words": [len(indices)],
            "numbers": [indices.astype("<i4").tobytes()],
            "opens_piece": [np.packbits(np.concatenate(starts_segment)).tobytes()],
            "words": arrays.lists(dictionary.view(pa.string()), dictionary_size),
            "counts": arrays.lists(np.bincount(indices), dictionary_size),
        }
    )
