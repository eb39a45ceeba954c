"""Jaccard similarity self-join of documents on their word shingles, using an LSH forest.

1. Compute a MinHash signature for every text and collapse exact duplicates into a single node.
2. Split the tries into subtrees at the depth required to reach the target recall on this corpus.
3. Verify the texts in large subtrees against a central text. Those close to it form a *core*, whose links are proved
   and counted in linear time (``crowds``). Those that share only a template are *isolated* (``aloof``): they provably
   link to no other isolated text outside their own small group, identified by ``clan`` (``templates``).
4. Split each subtree into blocks. Every pair of blocks that neither proof resolves forms a *tile*. The remainder of a
   large subtree thus becomes many tasks of bounded size, without capping the number of candidates.
5. Treat a tile's sorted paths as a trie and search upwards from each text's leaf as far as its recall requires. This
   needs only signatures, so texts are fetched only if they have a candidate.
6. Verify candidates on their exact shingles. Pairs never leave the task: each tile emits per-text link counts and a
   spanning forest of the links, from which the clusters are computed as connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.llm import arrays
from tricktally.llm.crowds import get_large_subtree_texts, find_cores
from tricktally.llm.documents import (
    annotate,
    document_key,
    filter_kept_documents,
    prefilter_by_keys,
    aggregate_by_key,
)
from tricktally.llm.lsh_forest import DEPTH, DIGIT_BITS, Forest
from tricktally.llm.memory import releases_memory, small_batches
from tricktally.llm.templates import find_isolated_texts
from tricktally.operators.graph import connected_components
from tricktally.operators.parallelism import shuffle_partitions
from tricktally.sources.scratch import checkpoint, spill_files

BLOCK_TEXTS = 256

# When sizing blocks, a text with more shingles than this counts as multiple texts.
_SHINGLES_PER_TEXT = 1_000
_SUBTREE = ["tree", "prefix"]
# Every text in a subtree is grouped under clan = -1. Texts that have a clan id are also grouped under that id.
_GROUP_KEY = [*_SUBTREE, "clan"]
_TILE = [*_GROUP_KEY, "low", "high"]
_PAIRS_PER_BATCH = 4_096
_MATRIX_CELLS = 4 << 20

_Spill = Callable[[DataFrame], DataFrame]


def jaccard_classes(
    docs: DataFrame, forest: Forest = Forest(), block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``n_links``, ``is_first`` and ``key`` per row.

    Two rows are linked if their similarity is at least the forest's threshold. ``n_links`` counts the other rows that
    a row is linked to, including identical texts and duplicate rows. Each cluster is a connected component, and its
    ``class_id`` is the id of its first document (smallest id, nulls last). Null and blank texts form one cluster.

    Texts are never truncated, other columns are ignored regardless of name, and empty input returns no rows.
    """
    keyed = docs.select(document_key().alias("key"), "text")
    signatures = annotate(
        keyed,
        forest.sign,
        ["text"],
        "paths array<long>, shingles long, probe_depth int, steps int",
    )
    with small_batches(docs.sparkSession), spill_files(
        docs.sparkSession, "jaccard"
    ) as spill:
        rows = spill(
            with_columns(
                signatures, digest="unhex(sha2(coalesce(text, ''), 256))"
            ).drop("text")
        )
        signature_aggs = (
            F.first(name).alias(name)
            for name in ("paths", "shingles", "probe_depth", "steps")
        )
        distinct = rows.groupBy("digest").agg(
            *to_aliased_columns(key="min(key)", copies="count(*)"), *signature_aggs
        )
        nodes = spill(with_columns(distinct, node="monotonically_increasing_id()"))

        depth = forest.search_depth(
            dict(nodes.groupBy("probe_depth").count().collect())
        )
        members = spill(_find_shared_subtrees(nodes, depth, spill))
        cores, isolated = _find_cores_and_isolated_texts(
            members.filter(F.col("texts") > block_texts),
            nodes,
            keyed,
            forest,
            block_texts,
            spill,
        )
        candidates = spill(
            _with_candidates(
                _tiles(members, nodes, cores, isolated, block_texts, spill), forest
            )
        )
        texts = aggregate_by_key(
            prefilter_by_keys(keyed, candidates), candidates, text="first(text)"
        )
        edges = spill(_verify_candidates(candidates.join(texts, "key"), forest)).union(
            cores.select("key", "root", "links")
        )

        components = connected_components(edges.selectExpr("key AS src", "root AS dst"))
        clusters = (
            nodes.join(components.withColumnRenamed("node", "key"), "key", "left")
            .join(
                edges.groupBy("key").agg(*to_aliased_columns(links="sum(links)")),
                "key",
                "left",
            )
            .selectExpr(
                "digest",
                "coalesce(component, key) AS first",
                "copies - 1 + coalesce(links, 0) AS n_links",
            )
        )
        columns = [
            "key.id AS doc_id",
            "first.id AS class_id",
            "n_links",
            "key = first AS is_first",
            "key",
        ]
        return checkpoint(rows.join(clusters, "digest").selectExpr(*columns))


def drop_near_copies(
    docs: DataFrame, forest: Forest = Forest(), block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Drop near-duplicates, keeping one row for the first document of each cluster and preserving the input columns."""
    return filter_kept_documents(
        docs, with_columns(jaccard_classes(docs, forest, block_texts), kept="is_first")
    )


def _find_shared_subtrees(nodes: DataFrame, depth: int, spill: _Spill) -> DataFrame:
    """Return one row per ``node`` and non-singleton subtree, with the subtree's size in ``texts``."""
    leaves = nodes.selectExpr("node", "posexplode(paths) AS (tree, path)")
    leaves = with_columns(
        leaves, prefix=f"shiftright(path, {DIGIT_BITS * (DEPTH - depth)})"
    ).drop("path")
    # Materialise before the join so that Spark can split the skewed partition of a large subtree.
    shared_subtrees = spill(
        leaves.groupBy(*_SUBTREE)
        .agg(*to_aliased_columns(texts="count(*)"))
        .filter("texts > 1")
    )
    return leaves.join(shared_subtrees, _SUBTREE)


def _find_cores_and_isolated_texts(
    large_subtrees: DataFrame,
    nodes: DataFrame,
    keyed: DataFrame,
    forest: Forest,
    block_texts: int,
    spill: _Spill,
) -> tuple[DataFrame, DataFrame]:
    """Find the cores in large subtrees, then the isolated texts among those that belong to no core."""
    empty_df = with_columns(
        nodes.filter("false"), core="node", root="key", links="copies", clan="node"
    )
    cores = empty_df.select("node", "core", "key", "root", "links")
    isolated = empty_df.select("node", "clan")
    if not large_subtrees.isEmpty():
        texts = get_large_subtree_texts(large_subtrees, nodes, keyed)
        cores = spill(find_cores(texts, forest))
        isolated = find_isolated_texts(
            texts.join(cores, "node", "left_anti"), forest, block_texts, spill
        )
    return cores, isolated


def _tiles(
    members: DataFrame,
    nodes: DataFrame,
    cores: DataFrame,
    aloof: DataFrame,
    block_texts: int,
    spill: _Spill,
) -> DataFrame:
    """Assign each subtree member to a ``block`` and replicate it to every tile (``low``, ``high``) of that block.

    Regular blocks (``loose``) are numbered first and paired with every block. They are followed by the blocks of the
    largest core (``proved``) and of the isolated texts (``apart``), which are paired only with blocks of another type.
    """
    nodes = nodes.join(cores.select("node", "core"), "node", "left").join(
        with_columns(aloof, aloof="true"), "node", "left"
    )
    enriched = with_columns(members.join(nodes, "node"), core="coalesce(core, node)")
    enriched = with_columns(enriched, clan="explode(array_compact(array(-1L, clan)))")
    enriched = with_columns(enriched, aloof="aloof IS NOT NULL AND clan < 0")

    capacity = block_texts * _SHINGLES_PER_TEXT
    load_sql = f"sum(least(greatest(shingles, {_SHINGLES_PER_TEXT}), {capacity}))"
    core_stats = enriched.groupBy(*_GROUP_KEY, "core", "aloof").agg(
        *to_aliased_columns(texts="count(*)", load=load_sql)
    )
    group_stats = core_stats.groupBy(*_GROUP_KEY).agg(
        *to_aliased_columns(
            load="sum(if(aloof, 0, load))",
            apart=f"int(ceil(sum(if(aloof, load, 0)) / {capacity}))",
            largest="max(if(texts > 1, struct(load, core), NULL))",
            texts="sum(texts)",
        )
    )
    layouts = group_stats.filter("texts > 1").select(
        *_GROUP_KEY,
        "apart",
        *to_aliased_columns(
            largest_core="largest.core",
            loose=f"int(ceil((load - coalesce(largest.load, 0)) / {capacity}))",
            proved=f"int(ceil(coalesce(largest.load, 0) / {capacity}))",
        ),
    )
    with_layout = with_columns(
        enriched.join(
            spill(layouts.filter("loose > 0 OR proved > 0 AND apart > 0")), _GROUP_KEY
        ),
        first="CASE WHEN aloof THEN loose + proved WHEN core = largest_core THEN loose ELSE 0 END",
        skipped="CASE WHEN aloof THEN apart WHEN core = largest_core THEN proved ELSE 0 END",
    )
    block_pairs = with_columns(
        with_layout, other="explode(sequence(0, loose + proved + apart - skipped - 1))"
    )
    block_pairs = with_columns(
        block_pairs,
        block="int(first + pmod(xxhash64(key), if(skipped > 0, skipped, loose)))",
        other="if(other < first, other, other + skipped)",
    )
    tiled = with_columns(
        block_pairs, low="least(block, other)", high="greatest(block, other)"
    )
    return tiled.select(*_TILE, "block", "core", "paths", "steps", "key", "copies")


def _partition_by_tile(members: DataFrame) -> DataFrame:
    partitioned = members.repartition(shuffle_partitions(members.sparkSession), *_TILE)
    return partitioned.sortWithinPartitions(*_TILE, F.expr("paths[tree]"), "key")


def _with_candidates(members: DataFrame, forest: Forest) -> DataFrame:
    """Scan the sorted tries and keep the members that have at least one candidate in their tile."""

    @releases_memory
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sizes in _rebatch_by_tile(batches):
            has_candidate = np.zeros(len(batch), bool)
            for pairs in _candidate_pairs(batch, sizes, forest):
                has_candidate[pairs] = True
            yield batch.filter(has_candidate)

    return _partition_by_tile(members).mapInArrow(filter_batches, members.schema)


def _verify_candidates(members: DataFrame, forest: Forest) -> DataFrame:
    """Return the linked row count (``links``) and spanning tree ``root`` for each tile and linked ``key``."""

    @releases_memory
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sizes in _rebatch_by_tile(batches):
            links = np.zeros(len(batch), np.int64)
            roots = np.arange(len(batch))
            copies = batch["copies"].to_numpy()
            for start, size in zip(arrays.run_offsets(sizes), sizes):
                tile = batch.slice(start, size)
                pairs = np.concatenate(
                    list(_candidate_pairs(tile, np.array([size]), forest)), axis=1
                )
                pairs = pairs[
                    :,
                    _jaccard_similarities(tile["text"], *pairs, forest)
                    >= forest.threshold,
                ]
                np.add.at(
                    links, start + pairs.ravel(), copies[start + pairs[::-1].ravel()]
                )
                roots[start : start + size] = start + arrays.label_connected_components(
                    size, pairs
                )
            result = pa.record_batch(
                {"key": batch["key"], "root": batch["key"].take(roots), "links": links}
            )
            yield result.filter(links > 0)

    schema = members.selectExpr("key", "key AS root", "copies AS links").schema
    return _partition_by_tile(members).mapInArrow(verify_batches, schema)


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows so that no tile spans two batches, and yield each batch with its tile sizes."""
    remainder = None
    for batch in filter(len, batches):
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        boundaries = (
            np.flatnonzero(
                np.any([np.diff(batch[name].to_numpy()) for name in _TILE], axis=0)
            )
            + 1
        )
        if len(boundaries):
            yield batch[: boundaries[-1]], np.diff(boundaries, prepend=0)
        remainder = batch[boundaries.max(initial=0) :]
    if remainder is not None:
        yield remainder, np.array([len(remainder)])


def _candidate_pairs(
    batch: pa.RecordBatch, sizes: np.ndarray, forest: Forest
) -> Iterator[np.ndarray]:
    """Yield each tile's candidate pairs as bounded (2, n) arrays of row indices, skipping pairs within one core."""
    columns = ("tree", "low", "high", "block", "core", "steps")
    tree, low, high, block, core, steps = (batch[name].to_numpy() for name in columns)
    paths = batch["paths"].flatten().to_numpy().reshape(len(batch), -1)
    rows = np.arange(len(batch))
    starts = arrays.run_offsets(sizes)[:-1]
    # The highest trie nodes searched in a tile are runs of its sorted paths. Pair each row with the rest of its run.
    prefixes = paths[rows, tree] >> forest.ignored_bits(
        np.repeat(np.maximum.reduceat(steps, starts), sizes), tree
    )
    boundaries = np.union1d(starts, np.flatnonzero(np.diff(prefixes, append=-1)) + 1)
    pair_counts = boundaries[np.searchsorted(boundaries, rows, "right")] - rows - 1
    for row_slice in arrays.iter_batch_slices(pair_counts, _PAIRS_PER_BATCH):
        left = np.repeat(rows[row_slice], pair_counts[row_slice])
        right = left + 1 + arrays.positions_in_runs(pair_counts[row_slice])
        in_tile = (low[left] == high[left]) | (block[left] != block[right])
        left, right = pairs = np.array([left, right])[
            :, in_tile & (core[left] != core[right])
        ]
        yield pairs[
            :,
            forest.are_candidates(
                paths[left], paths[right], tree[left], steps[pairs].max(axis=0)
            ),
        ]


def _jaccard_similarities(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, forest: Forest
) -> np.ndarray:
    """Compute the exact Jaccard similarity of text pairs in a tile from products of its text-by-shingle matrix."""
    vocabulary: dict[tuple, int] = {}
    shingle_ids = [
        np.array(
            [vocabulary.setdefault(shingle, len(vocabulary)) for shingle in shingles]
        )
        for shingles in forest.shingles(texts)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_ids])
    rows = arrays.run_ids(sizes)
    columns = np.concatenate(shingle_ids)
    is_shared = np.bincount(columns) > 1
    rows = rows[is_shared[columns]]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]
    intersections = np.zeros(len(left), np.int64)
    width = max(min(_MATRIX_CELLS // len(texts), is_shared.sum()), 1)
    for start in range(0, is_shared.sum(), width):
        matrix = np.zeros((len(texts), width), np.float32)
        in_range = (columns >= start) & (columns < start + width)
        matrix[rows[in_range], columns[in_range] - start] = 1
        intersections += (matrix @ matrix.T)[left, right].astype(np.int64)
    return intersections / (sizes[left] + sizes[right] - intersections)
