"""Exact top-k inner product search using score-at-a-time traversal of impact-ordered indexes (Anh and Moffat, 2006).

Vectors are partitioned into shards and queries into blocks, and each (shard, block) pair is searched by one task. A
shard's index groups each dimension's postings into *segments* of equal quantised magnitude. A query processes segments
in descending order of impact (that magnitude times the query weight) and adds them to per-vector accumulators.
A vector has one posting per dimension, so its number of unread postings bounds its remaining score. The search
terminates early once these bounds leave only a few top-k candidates, which are scored exactly. The per-shard results
are then merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tricktally.functions.expressions import with_columns
from tricktally.llm import arrays
from tricktally.operators.parallelism import shuffle_partitions
from tricktally.sources.scratch import checkpoint_with_metrics

_LEVELS = 127
# Fractions of a query's postings after which the search checks for early termination.
_SEARCH_FRACTIONS = np.array([0.5, 0.65, 0.8, 1.0])
# A search terminates once at most this many candidates remain per requested result.
_CANDIDATES_PER_RESULT = 16
_LONG_RANGE = (-(1 << 63) + 1, (1 << 63) - 1)


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each ``embedding`` as floor(``scale`` * x), returning ``vec_id`` and the integer ``vector``.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    finite = embeddings.filter(
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    return finite.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return up to ``k`` top vectors per query by inner product, as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have an integer ``vec_id`` and an integer ``vector``. A query never matches the vector with its own id,
    and ties go to the smaller id. Rows with a null id, vector or component are dropped, and rows are deduplicated by
    id, keeping the greatest vector. Shorter vectors are zero-padded. Scores saturate at 64 bits.
    Other columns are ignored regardless of their names. The result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    (vectors, n_vectors), (queries, n_queries) = _deduplicate_by_id(
        vectors
    ), _deduplicate_by_id(queries)
    n_shards = max(
        math.ceil(n_vectors / shard_rows), spark.sparkContext.defaultParallelism
    )
    n_blocks = max(math.ceil(n_queries / block_rows), 1)
    vectors = with_columns(
        vectors,
        shard=_hash_bucket_sql(n_shards),
        block=f"explode(sequence(0, {n_blocks - 1}))",
    )
    queries = with_columns(
        queries,
        shard=f"explode(sequence(0, {n_shards - 1}))",
        block=_hash_bucket_sql(n_blocks),
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        width = pc.max(pc.list_value_length(shard["vector"])).as_py() or 1
        index = ImpactIndex(shard["vec_id"].to_numpy(), _to_matrix(shard, width))
        query_ids = block["vec_id"].to_numpy()
        results = [
            index.search(query, k, query_id)[:2]
            for query_id, query in zip(query_ids, _to_matrix(block, width))
        ]
        ids, scores = np.concatenate([np.empty((2, 0), np.int64), *results], axis=1)
        counts = np.array([len(top_ids) for top_ids, _ in results], np.int64)
        return pa.table(
            {"query_id": np.repeat(query_ids, counts), "vec_id": ids, "score": scores}
        )

    def group_by_task(df: DataFrame) -> GroupedData:
        """Assign searches to tasks round-robin. They are few and slow, so hash partitioning would leave tasks idle."""
        n_tasks = min(n_shards * n_blocks, shuffle_partitions(spark))
        with_task = with_columns(
            df, task=f"int((bigint(block) * {n_shards} + shard) % {n_tasks})"
        )
        return with_task.repartitionById(n_tasks, "task").groupBy(
            "task", "shard", "block"
        )

    shard_top_k = (
        group_by_task(queries)
        .cogroup(group_by_task(vectors))
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class ImpactIndex:
    """An inverted index for one shard. Components are quantised to a signed level times ``step``, within step / 2."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        components = vectors.T.astype(np.float64, order="C")
        self._largest = np.abs(components).max(initial=1)
        self._step = math.ceil(self._largest / _LEVELS)
        levels = np.rint(components / self._step).astype(np.int8)
        self._postings = np.argsort(-np.abs(levels), axis=1, kind="stable")
        self._postings_per_vector = np.count_nonzero(levels, axis=0)
        self._levels = np.take_along_axis(levels, self._postings, axis=1).astype(
            np.float64
        )
        sizes = np.array(
            [np.bincount(np.abs(row), minlength=_LEVELS + 1) for row in levels]
        )
        sizes[:, 0] = 0
        self._segment_dimension, self._segment_level = np.nonzero(sizes)
        self._segment_size = sizes[sizes > 0]

    def search(
        self, query: np.ndarray, k: int, excluded: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids and scores, skipping the ``excluded`` id, and the number of postings read."""
        weights = query.astype(np.float64)
        impacts = np.abs(weights)[self._segment_dimension] * self._segment_level
        segments = np.argsort(-impacts)[: np.count_nonzero(impacts)]
        dimensions = self._segment_dimension[segments]
        sizes = self._segment_size[segments]
        impacts = impacts[segments]
        # Upper bound on quantisation and floating-point error, in units of a step.
        max_error = np.abs(weights).sum() * (self._step // 2 / self._step + 1e-9)

        candidates = np.flatnonzero(self._ids != excluded)
        accumulators = np.zeros(len(self._ids))
        offsets = np.zeros(len(query), np.int64)
        n_unread = np.minimum(self._postings_per_vector, np.count_nonzero(query))
        for n_segments in np.searchsorted(
            np.cumsum(sizes), _SEARCH_FRACTIONS * sizes.sum(), "right"
        ):
            end_offsets = np.bincount(
                dimensions[:n_segments], sizes[:n_segments], len(query)
            ).astype(np.int64)
            for dimension in np.flatnonzero(end_offsets > offsets).tolist():
                span = dimension, slice(offsets[dimension], end_offsets[dimension])
                np.add.at(
                    accumulators,
                    self._postings[span],
                    self._levels[span] * weights[dimension],
                )
                np.subtract.at(n_unread, self._postings[span], 1)
            offsets = end_offsets
            next_impacts = np.zeros(len(query))
            # An unread posting contributes at most the impact of its dimension's next segment.
            np.maximum.at(next_impacts, dimensions[n_segments:], impacts[n_segments:])
            max_gains = np.append(0, np.sort(next_impacts)[::-1].cumsum())
            candidates = self._possible(
                candidates,
                accumulators[candidates],
                max_gains[n_unread[candidates]] + max_error,
                query,
                k,
            )
            if len(candidates) <= _CANDIDATES_PER_RESULT * k:
                break

        ids = self._ids[candidates]
        scores = self._exact_scores(candidates, query)
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k], int(offsets.sum())

    def _possible(
        self,
        rows: np.ndarray,
        partial_scores: np.ndarray,
        slack: np.ndarray,
        query: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Prune rows whose score upper bound is below a known lower bound on the k-th best score."""
        if len(rows) <= k:
            return rows
        threshold = self._exact_scores(
            rows[np.argpartition(partial_scores, -k)[-k:]], query
        ).min()
        return rows[
            np.maximum((partial_scores + slack) * self._step, _LONG_RANGE[0])
            >= threshold
        ]

    def _exact_scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        if self._largest * np.abs(query.astype(np.float64)).sum() < 2.0**62:
            return self._vectors[rows] @ query
        return np.clip(
            self._vectors[rows].astype(object) @ query.astype(object), *_LONG_RANGE
        ).astype(np.int64)


def _hash_bucket_sql(n_buckets: int) -> str:
    return f"int(pmod(xxhash64(vec_id), {n_buckets}))"


def _deduplicate_by_id(vectors: DataFrame) -> tuple[DataFrame, int]:
    non_null = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    typed = non_null.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<bigint>) AS vector"
    )
    deduped, metrics = checkpoint_with_metrics(
        typed.groupBy("vec_id").agg(F.max("vector").alias("vector")), n="count(*)"
    )
    return deduped, metrics["n"]


def _to_matrix(table: pa.Table, width: int) -> np.ndarray:
    """Stack the vectors as rows, zero-padded or truncated to ``width``. Dropped components only multiply zeros."""
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), lengths.max(initial=width)), np.int64)
    matrix[arrays.run_ids(lengths), arrays.positions_in_runs(lengths)] = (
        pc.list_flatten(table["vector"]).to_numpy()
    )
    return matrix[:, :width]
