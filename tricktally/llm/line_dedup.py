"""Deduplication of multi-line passages using content-defined chunks and pairs of adjacent lines.

A rolling hash is computed over a text's line hashes, and a chunk ends at each local minimum
(Bjørner, Blass and Gurevich, 2010). Boundaries depend only on nearby lines, so a passage is chunked the same way
wherever it occurs, except at its edges. When the minima tie, as in a run of identical lines, chunks have the minimum
length, so the run produces duplicate chunks and is deduplicated too.

Duplicate chunks are removed first. Short passages and the edges of long ones share no chunk with their earlier copy,
so a second pass compares the pairs of adjacent lines that are not contained in a removed chunk. These always include
the first occurrence of each pair, because everything in a removed chunk also occurs earlier.

Both span types are first shuffled as hashes. Only spans with a duplicate hash are extracted and compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.llm import arrays
from tricktally.llm.documents import annotate, document_key, aggregate_by_key
from tricktally.sources.scratch import checkpoint, spill_files

_ROLLING_BASE, _MODULUS = 0x100000001B3, 1 << 64
_SPAN_SCHEMA = "start: long, stop: long, line: long, lines: long, hash: long, is_chunk: boolean, chunk: long"

# Joins the segments of ``bytes`` outside the removed spans, excluding the line feeds adjacent to each span.
_REMAINING_TEXT_SQL = """array_join(
    transform(
        filter(
            transform(sequence(0, size(starts)), n -> struct(
                coalesce(get(stops, n - 1).stop + 1, 0) AS start, coalesce(get(starts, n).start - 1, size) AS stop)),
            gap -> gap.start <= gap.stop),
        gap -> string(substring(bytes, gap.start + 1, gap.stop - gap.start))),
    '\\n')"""
# Removed spans can overlap, so each one counts only the lines that the previous span does not cover.
_REMOVED_LINE_COUNT_SQL = """aggregate(
    transform(starts, (cut, n) -> stops[n].line - greatest(cut.line, get(stops, n - 1).line)),
    0L, (total, lines) -> total + lines)"""


def drop_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1
) -> DataFrame:
    """Remove duplicate passages, returning ``doc_id``, the cleaned ``text`` and removal counts for each document.

    A run of two or more lines is removed if it also starts earlier in the corpus, ordered by id (nulls last) and then
    position. Single duplicate lines are kept, and whitespace-only chunks or pairs never count as duplicates.
    ``removed_lines`` is the sum of ``chunk_lines`` (from ``removed_chunks``) and ``pair_lines`` (from remaining pairs).

    The rolling hash covers ``window`` lines. Chunks have more than ``radius`` lines, ``2 * radius + 1`` on average.
    Null texts stay null, and fully removed texts become empty. Rows with the same id and text count as one document.

    Texts are never truncated, other columns are ignored regardless of name, and empty input returns no rows.
    """

    def extract_spans(texts: pa.Array) -> list:
        encoded = arrays.filled(texts).cast(pa.large_binary()).to_pylist()
        return [[list(_removable_spans(text, window, radius)) for text in encoded]]

    keyed = docs.select(document_key().alias("key"), "text")
    with spill_files(docs.sparkSession, "chunks") as spill:
        annotated = annotate(
            keyed, extract_spans, ["text"], f"spans array<struct<{_SPAN_SCHEMA}>>"
        )
        spans = spill(annotated.select("key", F.inline("spans")))
        # Materialise before the join so that Spark can split the skewed partition of a very frequent span.
        duplicate_hashes = spill(
            spans.groupBy("hash", "is_chunk").count().filter("count > 1").drop("count")
        )
        candidates = checkpoint(spans.join(duplicate_hashes, ["hash", "is_chunk"]))

    # All downstream uses of the texts reuse the same shuffle.
    texts = aggregate_by_key(keyed, candidates, bytes="first(binary(text))")
    chunks = _later_occurrences(candidates.filter("is_chunk"), texts)
    remaining_pairs = candidates.filter("NOT is_chunk").join(
        with_columns(chunks, chunk="line"), ["key", "chunk"], "left_anti"
    )
    pairs = _later_occurrences(remaining_pairs, texts)
    removals = (
        with_columns(chunks, is_chunk="true")
        .union(with_columns(pairs, is_chunk="false"))
        .groupBy("key")
    )
    # Sorting starts and stops separately produces intervals that cover the same lines but are never nested.
    removals = removals.agg(
        *to_aliased_columns(
            starts="sort_array(collect_list(struct(start, line)))",
            stops="sort_array(collect_list(struct(stop, line + lines AS line)))",
            chunks="count_if(is_chunk)",
            chunk_lines="sum(if(is_chunk, lines, 0))",
        )
    )
    cleaned = (
        with_columns(texts, size="length(bytes)")
        .join(removals, "key", "left")
        .select(
            *to_aliased_columns(
                doc_id="key.id",
                text=f"if(starts IS NULL, string(bytes), {_bind_bytes_once(_REMAINING_TEXT_SQL)})",
                removed_chunks="coalesce(chunks, 0)",
                removed_lines=f"coalesce({_REMOVED_LINE_COUNT_SQL}, 0)",
                chunk_lines="coalesce(chunk_lines, 0)",
            )
        )
    )
    return with_columns(cleaned, pair_lines="removed_lines - chunk_lines")


def chunk_boundaries(lines: list[bytes], window: int, radius: int) -> list[int]:
    """Return the starting line index of each chunk, followed by the total line count."""
    hashes = [xxhash.xxh3_64_intdigest(line) for line in lines]
    outgoing_weight = pow(_ROLLING_BASE, window, _MODULUS)
    state = 0
    rolling_hashes = []
    for incoming, outgoing in zip(hashes, [0] * window + hashes):
        state = (
            state * _ROLLING_BASE + incoming - outgoing * outgoing_weight
        ) % _MODULUS
        rolling_hashes.append(state)
    starts = [0]
    for i in range(radius, len(lines) - radius - 1):
        if i >= starts[-1] + radius and rolling_hashes[i] == min(
            rolling_hashes[i - radius : i + radius + 1]
        ):
            starts.append(i + 1)
    return [*starts, len(lines)]


def _removable_spans(text: bytes, window: int, radius: int) -> Iterator[dict]:
    """Yield chunk and line-pair spans. ``chunk`` is the first line of the chunk fully containing the span, if any."""
    lines = text.split(b"\n")
    offsets = [0, *accumulate(len(line) + 1 for line in lines)]
    for chunk_start, chunk_end in pairwise(chunk_boundaries(lines, window, radius)):
        pairs = (
            (line, line + 2, False)
            for line in range(chunk_start, min(chunk_end, len(lines) - 1))
        )
        for start_line, end_line, is_chunk in [(chunk_start, chunk_end, True), *pairs]:
            start = offsets[start_line]
            stop = offsets[end_line] - 1
            if (
                end_line - start_line > 1
                and not (content := text[start:stop]).isspace()
            ):
                yield {
                    "start": start,
                    "stop": stop,
                    "line": start_line,
                    "lines": end_line - start_line,
                    "hash": _chunk_hash(content),
                    "is_chunk": is_chunk,
                    "chunk": chunk_start if end_line <= chunk_end else None,
                }


def _chunk_hash(chunk: bytes) -> int:
    return xxhash.xxh3_64_intdigest(chunk) >> 1


def _bind_bytes_once(expression: str) -> str:
    """Bind ``bytes`` to a lambda variable to avoid the quadratic cost of copying the text on every column access."""
    return f"transform(array(bytes), bytes -> {expression})[0]"


def _later_occurrences(suspects: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the key and position of each candidate span that is byte-identical to an earlier one."""
    spans_by_key = suspects.groupBy("key").agg(
        *to_aliased_columns(spans="collect_set(struct(start, stop, line, lines, hash))")
    )
    content_sql = "substring(bytes, s.start + 1, s.stop - s.start)"
    extract_sql = f"transform(spans, s -> struct(s.start, s.stop, s.line, s.lines, s.hash, {content_sql} AS content))"
    spans = texts.join(spans_by_key, "key").select(
        "key", F.inline(F.expr(_bind_bytes_once(extract_sql)))
    )
    first_occurrences = spans.groupBy("content").agg(
        *to_aliased_columns(hash="min(hash)", first="min(struct(key, start))")
    )
    duplicates = spans.join(first_occurrences, ["hash", "content"]).filter(
        "struct(key, start) != first"
    )
    return duplicates.select("key", "start", "stop", "line", "lines")
