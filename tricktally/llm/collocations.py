"""Mine collocations from exact counts: phrases that occur far more often than the counts of their parts suggest.

1. Encode the corpus as shards of word ids (``word_ids``). A phrase is at most as frequent as its rarest word, so n-grams
   containing a word below the minimum count are never generated.
2. Count each shard's n-grams into quotient filters, one per key range (``quotient_filter``). This pre-aggregation
   emits one entry per phrase per shard, however common the phrase is.
3. Merge each range's filters across shards. With many shards this takes several rounds. In each, a task merges a few
   hundred filters and splits the result into as many narrower ranges, which keeps its load at that of one shard.
4. Decode only the frequent n-grams into rows, join them to the counts of their sub-n-grams and score them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.llm import arrays
from tricktally.llm.quotient_filter import (
    KeyCounts,
    Permutation,
    from_filter,
    to_filters,
)
from tricktally.llm.word_ids import split_into_shards, assign_word_ids, decode_shard
from tricktally.operators.lookup import lookup, lookup_computed
from tricktally.operators.parallelism import shuffle_partitions
from tricktally.sources.scratch import checkpoint, spill_files

_SCORE_SCALE = 1_000_000
# ``origin`` is a hash of the shard; each merge round consumes some of its bits.
_FILTER_SCHEMA = "origin long, n int, prefix long, filter binary"
_FILTER_ARROW_SCHEMA = pa.schema(
    {"origin": pa.int64(), "n": pa.int32(), "prefix": pa.int64(), "filter": pa.binary()}
)

_SpillFn = Callable[[DataFrame], DataFrame]


def mine_collocations(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    nested_percent: int = 50,
    top: int = 2_000,
    shard_words: int = 3_000_000,
    fan_in: int = 256,
) -> DataFrame:
    """Return the ``top`` phrases per language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ASCII letters are lowercased. Texts are split into segments at ``.,;:!?`` and line breaks, then into words at spaces
    and tabs. A candidate is a phrase of two to ``max_words`` words within a segment that occurs ``a`` >= ``min_count``
    times, including overlaps. A split into parts that occur ``l`` and ``r`` times scores floor(1,000,000 a a / (l r));
    the lowest-scoring split is used, taking the first on ties. A candidate is dropped if a longer one containing it has
    at least ``nested_percent`` percent of its count. ``n`` is the language's total word count. Ties in score are broken
    by ``a`` descending, then by phrase in byte order.

    A null ``text`` is treated as empty and a null ``lang`` as ``und``. Rows are not deduplicated, texts are never
    truncated, other columns are ignored whatever their names, and empty input produces no rows. A task counts about
    ``shard_words`` words at a time and merges filters from up to ``fan_in`` shards; neither setting affects the result.
    """
    with spill_files(docs.sparkSession, "collocations") as spill:
        shards = spill(split_into_shards(docs, shard_words))
        word_ids = spill(assign_word_ids(shards, min_count))
        vocabulary = spill(
            word_ids.filter("word IS NOT NULL").select("id", "lang", "word", "count")
        )

        n_words = shards.agg(F.sum("n_words")).first()[0] or 0
        max_id = vocabulary.agg(F.max("id")).first()[0] or 0
        # Size each key range to half a shard's load, and give keys enough bits to identify their range.
        range_bits = math.ceil(n_words / shard_words).bit_length() + 1
        permutations = {
            n: Permutation(n, max(max_id.bit_length(), range_bits))
            for n in range(2, max_words + 1)
        }
        merge_plan = _plan_merge_rounds(range_bits, fan_in)
        filters = _build_shard_filters(
            shards, word_ids, permutations, merge_plan[0], range_bits
        )
        ngrams = spill(_frequent(filters, permutations, merge_plan, min_count))

        top_phrases = _top_n_per_language(
            spill(
                _score_candidates(ngrams, vocabulary, max_words, nested_percent, spill)
            ),
            top,
        )
        with_totals = lookup_computed(
            top_phrases,
            shards.groupBy("lang").agg(*to_aliased_columns(n="sum(n_words)")),
            "lang",
        )
        return checkpoint(
            with_totals.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        )


def _plan_merge_rounds(range_bits: int, fan_in: int) -> list[int]:
    """Return the prefix length, in bits, of the input filters for each merge round."""
    step = max(fan_in.bit_length() - 1, 1)
    return [*range(step, range_bits, step), range_bits]


def _build_shard_filters(
    shards: DataFrame,
    word_ids: DataFrame,
    permutations: dict[int, Permutation],
    prefix_bits: int,
    range_bits: int,
) -> DataFrame:
    def count_ngrams(shard: pa.Table, dictionary: pa.Table) -> pa.Table:
        local_ids, is_segment_start = decode_shard(shard)
        local_to_global = np.full(local_ids.max() + 1, -1)
        local_to_global[dictionary["number"].to_numpy()] = dictionary["id"].to_numpy()
        ids, tables = local_to_global[local_ids], []
        can_start, can_extend = ids >= 0, (ids >= 0) & ~is_segment_start
        for n, permutation in permutations.items():
            can_start = can_start[:-1] & can_extend[n - 1 :]
            key_counts = KeyCounts.of(
                permutation.keys(
                    [
                        ids[offset : offset + len(can_start)][can_start]
                        for offset in range(n)
                    ]
                )
            )
            tables.append(
                _build_filter_table(
                    shard["origin"][0].as_py(), key_counts, permutation, prefix_bits
                )
            )
        return pa.concat_tables(tables)

    origin = to_aliased_columns(origin=f"pmod(xxhash64(shard), {1 << range_bits})")
    n_partitions = shuffle_partitions(shards.sparkSession)
    encoded_texts = shards.select(
        "shard", "numbers", "opens_piece", *origin
    ).repartition(n_partitions, "shard")
    dictionaries = word_ids.select("shard", "number", "id").repartition(
        n_partitions, "shard"
    )
    return (
        encoded_texts.groupBy("shard")
        .cogroup(dictionaries.groupBy("shard"))
        .applyInArrow(count_ngrams, _FILTER_SCHEMA)
    )


def _frequent(
    filters: DataFrame,
    permutations: dict[int, Permutation],
    merge_plan: list[int],
    min_count: int,
) -> DataFrame:
    """Merge all filters and return the word ``ids`` and ``count`` of n-grams occurring at least ``min_count`` times."""

    def make_merge_fn(prefix_bits: int) -> Callable[[pa.Table], pa.Table]:
        def merge_and_split(group: pa.Table) -> pa.Table:
            permutation = permutations[group["n"][0].as_py()]
            return _build_filter_table(
                group["origin"][0].as_py(),
                _merge_filters(group),
                permutation,
                prefix_bits,
            )

        return merge_and_split

    def merge_and_decode(group: pa.Table) -> pa.Table:
        (keys, counts), permutation = (
            _merge_filters(group),
            permutations[group["n"][0].as_py()],
        )
        ids = permutation.ids(keys[:, counts >= min_count])
        counts = counts[counts >= min_count]
        return pa.table(
            {
                "ids": arrays.lists(ids.ravel(), np.full(len(counts), permutation.n)),
                "count": counts,
            }
        )

    n_partitions = shuffle_partitions(filters.sparkSession)
    group_cols = ["origin", "n", "prefix"]
    for used_bits, input_bits, output_bits in zip(
        [0, *merge_plan], merge_plan, [*merge_plan[1:], None]
    ):
        groups = (
            with_columns(
                filters, origin=f"shiftright(origin, {input_bits - used_bits})"
            )
            .repartition(n_partitions, *group_cols)
            .groupBy(*group_cols)
        )
        if output_bits:
            filters = groups.applyInArrow(make_merge_fn(output_bits), _FILTER_SCHEMA)
    return groups.applyInArrow(merge_and_decode, "ids array<long>, count long")


def _merge_filters(group: pa.Table) -> KeyCounts:
    return KeyCounts.merged(
        [from_filter(encoded.as_buffer()) for encoded in group["filter"]]
    )


def _build_filter_table(
    origin: int, key_counts: KeyCounts, permutation: Permutation, prefix_bits: int
) -> pa.Table:
    filters = to_filters(key_counts, permutation.bits, prefix_bits)
    rows = [
        {"origin": origin, "n": permutation.n, "prefix": prefix, "filter": encoded}
        for prefix, encoded in filters
    ]
    return pa.Table.from_pylist(rows, _FILTER_ARROW_SCHEMA)


def _score_candidates(
    ngrams: DataFrame,
    vocabulary: DataFrame,
    max_words: int,
    nested_percent: int,
    spill: _SpillFn,
) -> DataFrame:
    """Drop candidates subsumed by a longer n-gram, and return the rest with their text and lowest-scoring split."""
    by_sub_ngram = (
        _explode_sub_ngrams(ngrams, max_words)
        .filter("length > 1")
        .groupBy(F.col("part").alias("ids"))
    )
    with_longer_count = ngrams.join(
        by_sub_ngram.agg(*to_aliased_columns(longer="max(count)")), "ids", "left"
    )
    candidates = with_longer_count.filter(
        f"longer IS NULL OR 100BD * longer < {nested_percent}BD * count"
    ).drop("longer")

    # Every sub-n-gram of a frequent phrase is also frequent, so the lookup always finds its count.
    unigrams = vocabulary.selectExpr("array(id) AS part", "count AS f", "lang", "word")
    part_counts = spill(
        unigrams.unionByName(
            ngrams.selectExpr("ids AS part", "count AS f"), allowMissingColumns=True
        )
    )
    split_points = range(1, max_words)
    word_exprs = (
        f"max(if(start = {position}, word, NULL))" for position in range(max_words)
    )
    phrases = lookup(
        _explode_sub_ngrams(spill(candidates), max_words), part_counts, "part"
    ).groupBy("ids", F.col("count").alias("a"))
    phrases = phrases.agg(
        *to_aliased_columns(
            lang="max(lang)",
            phrase=f"concat_ws(' ', {', '.join(word_exprs)})",
            **{
                f"l_{k}": f"max(if(start = 0 AND length = {k}, f, NULL))"
                for k in split_points
            },
            **{
                f"r_{k}": f"max(if(start = {k} AND start + length = size(ids), f, NULL))"
                for k in split_points
            },
        )
    )
    split_structs = (
        f"struct({split_score_sql('a', f'l_{k}', f'r_{k}')} AS score, {k} AS k, l_{k} AS l, r_{k} AS r)"
        for k in split_points
    )
    min_split = f"array_min(slice(array({', '.join(split_structs)}), 1, size(ids) - 1))"
    return with_columns(phrases, cut=min_split).select(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score"
    )


def split_score_sql(phrase_count: str, left_count: str, right_count: str) -> str:
    """Return SQL for the score of a split, using decimal arithmetic that is exact for counts of up to 16 digits."""
    phrase_count, left_count, right_count = (
        f"CAST({count} AS decimal(16))"
        for count in (phrase_count, left_count, right_count)
    )
    return f"{_SCORE_SCALE} * {phrase_count} * {phrase_count} div ({left_count} * {right_count})"


def _explode_sub_ngrams(ngrams: DataFrame, max_words: int) -> DataFrame:
    """Explode each n-gram into one row per shorter contiguous sub-n-gram (``part``), with its ``start`` and ``length``."""
    spans = (
        f"struct({start} AS start, {n} AS length)"
        for n in range(1, max_words)
        for start in range(max_words - n + 1)
    )
    exploded = ngrams.selectExpr("*", f"inline(array({', '.join(spans)}))")
    valid_spans = exploded.filter("length < size(ids) AND start + length <= size(ids)")
    return with_columns(valid_spans, part="slice(ids, start + 1, length)")


def _top_n_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Add ``rank`` and keep the ``top`` rows per language. Rank salted buckets first, so no task sorts a whole language."""

    def top_n_per_group(df: DataFrame, *group_cols: str) -> DataFrame:
        window = Window.partitionBy(*group_cols).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        return with_columns(df, rank=F.row_number().over(window).cast("long")).filter(
            F.col("rank") <= top
        )

    n_buckets = math.isqrt(scored.count() // top) + 1
    return top_n_per_group(
        top_n_per_group(
            with_columns(scored, heat=f"pmod(xxhash64(phrase), {n_buckets})"),
            "lang",
            "heat",
        ),
        "lang",
    )
