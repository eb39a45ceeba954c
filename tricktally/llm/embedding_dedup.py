"""Near-duplicate detection for embeddings, using product quantisation and exact cosine verification.

1. Identical vectors are collapsed into one node. An inverted file (IVF) index is fitted to a sample (``quantiser``).
2. Each node is a *member* of its own list, stored as a PQ code, and a *query* against the lists it probes. For two
   nodes in different lists, only the one in the lower-numbered list queries the other, so no pair is compared twice.
3. Each list's members and queries are split into blocks, and each member/query block pair forms a *tile* of bounded
   size. Within a tile, distances to the codes come from lookup tables. Their error is bounded by the code's known
   quantisation error, so candidate filtering has no false negatives within the tile.
4. Full vectors are fetched only for candidates. Pairs are never shuffled: each tile emits per-node link counts and a
   spanning forest, from which the connected components are computed.

A dense cluster of near-duplicates would still produce a quadratic number of tiles. However, vectors within half the
threshold angle of a centre are all linked to each other. The links in such a *core* are counted in linear time, and
its blocks are not compared with each other.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.llm import arrays
from tricktally.llm.documents import annotate
from tricktally.llm.quantiser import InvertedLists
from tricktally.operators.graph import connected_components
from tricktally.operators.lookup import lookup, lookup_computed
from tricktally.operators.parallelism import shuffle_partitions
from tricktally.sources.scratch import checkpoint, spill_files

_TILE = ["list_no", "member_core", "member_block", "query_core", "query_block"]
# Tolerance for single-precision rounding in the squared distances from the lookup tables.
_ROUNDING_TOLERANCE = 1e-4
# Sample size for detecting dense clusters, and the minimum number of sampled vectors per cluster.
_CROWD_SAMPLE, _FEWEST_WITNESSES = 2_048, 4
_CHUNK_COMPONENTS = 1 << 17

_Spill = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold, recall and sizing settings for the near-duplicate search.

    ``target_recall`` is the probability of finding a pair exactly at the ``threshold``; recall is much higher for
    closer pairs, and 1 probes every list. The index is fitted to a hash-based sample of at most ``sample_rows``
    distinct vectors, but every vector is indexed. A tile has about ``block_rows`` members and as many queries.
    """

    threshold: float = 0.9
    target_recall: float = 0.99
    sample_rows: int = 16_384
    block_rows: int = 2_048
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.target_recall <= 1):
            raise ValueError(
                "the threshold must lie in (0, 1) and the target recall in (0, 1]"
            )


def embedding_components(
    embeddings: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``embeddings``.

    Two rows are linked if the search finds the pair and the double-precision cosine similarity of their ``embedding``
    values is at least the threshold. ``n_links`` counts the other rows a row is linked to, including identical vectors
    and duplicate rows. Each connected component is identified by its smallest ``vec_id``, and rows with that id are
    ``kept``.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links. Shorter vectors are
    zero-padded. A row with a null id is linked like any other, and is kept only if every id in its component is null.
    Other columns are ignored regardless of name, and empty input returns no rows.
    """
    typed = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    with spill_files(embeddings.sparkSession, "embeddings") as spill:
        rows = spill(
            annotate(
                typed, _hash_vectors, ["embedding"], "digest binary", _CHUNK_COMPONENTS
            )
        )
        aggregates = to_aliased_columns(
            embedding="first(embedding)", first_id="min(vec_id)", copies="count(*)"
        )
        distinct = rows.filter("digest IS NOT NULL").groupBy("digest").agg(*aggregates)
        nodes = spill(with_columns(distinct, node="monotonically_increasing_id()"))

        duplicate_links = nodes.filter("copies > 1").selectExpr(
            "node", "node AS root", "copies - 1 AS links"
        )
        links = spill(
            duplicate_links
            if nodes.isEmpty()
            else duplicate_links.union(_find_links(nodes, config, spill))
        )
        components = connected_components(
            links.selectExpr("node AS src", "root AS dst")
        )
        components = components.join(
            links.groupBy("node").agg(*to_aliased_columns(links="sum(links)")), "node"
        )
        components = spill(
            components.join(nodes.select("node", "digest", "first_id"), "node")
        )
        component_ids = components.groupBy("component").agg(
            *to_aliased_columns(name="min(first_id)")
        )
        by_digest = lookup_computed(components, component_ids, "component").select(
            "digest", "links", "name"
        )

        # Replace nulls with a join key that matches nothing: the join handles skewed keys but not skewed nulls.
        joined = lookup_computed(
            rows.selectExpr("vec_id", "coalesce(digest, X'') AS digest"),
            by_digest,
            "digest",
        )
        result = joined.select(
            "vec_id",
            *to_aliased_columns(
                n_links="coalesce(links, 0)", component_id="coalesce(name, vec_id)"
            ),
        )
        return checkpoint(with_columns(result, kept="vec_id <=> component_id"))


def _find_links(nodes: DataFrame, config: SearchConfig, spill: _Spill) -> DataFrame:
    """Return, per tile or core, each ``node`` with its count of linked rows (``links``) and its local ``root``."""
    n_nodes, width = nodes.selectExpr("count(*)", "max(size(embedding))").first()
    sample_key = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "digest"), 11) / 2.0**53
    )
    sampled_nodes = (
        nodes.filter(sample_key < (1.2 * config.sample_rows + 100) / n_nodes)
        .orderBy(sample_key)
        .limit(config.sample_rows)
    )
    sample = _l2_normalize(
        _to_scaled_matrix(
            sampled_nodes.select("embedding").toArrow()["embedding"], width
        )
    )
    deduplicated = _drop_near_duplicates(sample, config.threshold)
    index = InvertedLists.fit(
        deduplicated,
        2 * math.isqrt(n_nodes),
        config.threshold,
        config.target_recall,
        config.seed,
    )
    centres = _find_dense_cluster_centres(sample[:_CROWD_SAMPLE], n_nodes, config)
    indexed = spill(_index_nodes(nodes, index, centres, config.threshold))

    candidates = spill(
        _apply_per_tile(
            _tiles(indexed, config.block_rows, spill),
            _make_candidate_filter(index, config.threshold),
        )
    )
    with_vectors = candidates.join(nodes.select("node", "embedding", "copies"), "node")
    verified = _apply_per_tile(
        with_vectors,
        _make_link_verifier(width, config.threshold),
        "node long, root long, links long",
    )
    core_nodes = indexed.filter("core >= 0").select("node", "core", "copies")
    cores = core_nodes.groupBy("core").agg(
        *to_aliased_columns(root="min(node)", size="sum(copies)")
    )
    return verified.union(
        lookup_computed(core_nodes, cores, "core").selectExpr(
            "node", "root", "size - copies"
        )
    )


def _drop_near_duplicates(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Remove near-duplicates of the sample's leading vectors.

    A dense cluster would otherwise be split across many lists and require more probes.
    """
    vectors = sample.astype(np.float32)
    is_duplicate = np.zeros(len(sample), bool)
    for indices in np.array_split(np.arange(min(len(sample), _CROWD_SAMPLE)), 8):
        is_duplicate |= (
            (vectors[indices] @ vectors.T >= threshold)
            & (indices[:, None] < np.arange(len(sample)))
        ).any(axis=0)
    return sample[~is_duplicate]


def _find_dense_cluster_centres(
    sample: np.ndarray, n_nodes: int, config: SearchConfig
) -> np.ndarray:
    """Find the centres of clusters estimated to exceed two blocks. A poor centre only affects performance."""
    adjacency = sample @ sample.T >= config.threshold
    centres = np.empty((0, sample.shape[1]))
    min_samples = max(2 * config.block_rows * len(sample) / n_nodes, _FEWEST_WITNESSES)
    while (
        cluster_mask := adjacency[adjacency.sum(axis=1).argmax()].copy()
    ).sum() >= min_samples:
        centres = np.vstack(
            [centres, _l2_normalize(sample[cluster_mask].sum(axis=0, keepdims=True))]
        )
        adjacency[:, cluster_mask] = False
    return centres


def _index_nodes(
    nodes: DataFrame, index: InvertedLists, centres: np.ndarray, threshold: float
) -> DataFrame:
    """Add each node's ``lists`` (its own first), its ``core`` (-1 if none), and its member and query encodings.

    Queries are replicated to many lists, so they are quantised to int8. Both encodings store their quantisation error.
    """
    min_core_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    def encode_batch(embeddings: pa.Array) -> list:
        vectors = _l2_normalize(_to_scaled_matrix(embeddings, index.width))
        lists = index.nearest_lists(vectors)
        probe_mask = lists >= lists[:, :1]
        cores = (
            np.column_stack(
                [np.full(len(vectors), min_core_cosine), vectors @ centres.T]
            ).argmax(axis=1)
            - 1
        )
        codes, code_errors = index.encode(vectors, lists[:, 0])
        quantised = np.rint(
            127 * vectors / np.abs(vectors).max(axis=1, keepdims=True)
        ).astype(np.int8)
        query_errors = np.linalg.norm(_l2_normalize(quantised) - vectors, axis=1)
        encodings = [
            _as_bytes(codes),
            code_errors.astype(np.float32),
            _as_bytes(quantised),
            query_errors.astype(np.float32),
        ]
        return [
            arrays.lists(lists[probe_mask], probe_mask.sum(axis=1)),
            cores,
            *encodings,
        ]

    output_ddl = "lists array<long>, core int, code binary, code_error float, query binary, query_error float"
    encoded = annotate(
        nodes, encode_batch, ["embedding"], output_ddl, _CHUNK_COMPONENTS
    )
    return encoded.drop("digest", "embedding", "first_id")


def _tiles(indexed: DataFrame, block_rows: int, spill: _Spill) -> DataFrame:
    """Replicate each member and query to every tile that includes its block. A block belongs to at most one core."""
    members = indexed.select(
        "node",
        "core",
        *to_aliased_columns(
            list_no="lists[0]",
            is_member="true",
            at_home="true",
            form="code",
            error="code_error",
        ),
    )
    queries = indexed.selectExpr("*", "posexplode(lists) AS (place, list_no)").select(
        "node",
        "core",
        "list_no",
        *to_aliased_columns(
            is_member="false", at_home="place = 0", form="query", error="query_error"
        ),
    )
    combined = members.union(queries)
    group_keys = ["list_no", "is_member", "core"]
    block_counts = spill(
        combined.groupBy(*group_keys).agg(
            *to_aliased_columns(blocks=f"int(ceil(count(*) / {block_rows}))")
        )
    )
    # collect_list is bounded: a list has two groups per core it overlaps, and the sample limits the number of cores.
    layouts = block_counts.groupBy("list_no").agg(
        *to_aliased_columns(groups="collect_list(struct(is_member, core, blocks))")
    )
    layouts = with_columns(
        layouts.selectExpr("list_no", "groups", "inline(groups)"),
        groups="filter(groups, other -> other.is_member != is_member AND (other.core != core OR core < 0))",
    )
    with_blocks = with_columns(
        lookup(combined, spill(layouts), group_keys),
        block="int(pmod(xxhash64(node), blocks))",
    )
    replicated = with_columns(
        with_columns(with_blocks, other="explode(groups)"),
        other_block="explode(sequence(0, other.blocks - 1))",
    )
    tile_columns = to_aliased_columns(
        member_core="if(is_member, core, other.core)",
        member_block="if(is_member, block, other_block)",
        query_core="if(is_member, other.core, core)",
        query_block="if(is_member, other_block, block)",
    )
    return replicated.select(
        "list_no", *tile_columns, "node", "is_member", "at_home", "form", "error"
    )


def _apply_per_tile(
    rows: DataFrame,
    function: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str = "",
) -> DataFrame:
    """Apply ``function`` to each tile's members and queries.

    The output schema defaults to the input schema without ``form`` and ``error``.
    """

    def apply(tile: pa.Table) -> pa.Table:
        return function(
            tile.filter(tile["is_member"]), tile.filter(pc.invert(tile["is_member"]))
        )

    tiles = rows.repartition(shuffle_partitions(rows.sparkSession), *_TILE).groupBy(
        *_TILE
    )
    return tiles.applyInArrow(apply, schema or rows.drop("form", "error").schema)


def _make_candidate_filter(
    index: InvertedLists, threshold: float
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    radius = math.sqrt(2 - 2 * threshold + _ROUNDING_TOLERANCE)

    def filter_candidates(members: pa.Table, queries: pa.Table) -> pa.Table:
        vectors = _l2_normalize(_from_bytes(queries["form"]).view(np.int8))
        codes = _from_bytes(members["form"])
        lower_bounds = index.distances(vectors, members["list_no"][0].as_py(), codes)
        lower_bounds -= (
            members["error"].to_numpy()[:, None] + queries["error"].to_numpy()
        )
        is_candidate = (lower_bounds <= radius) & _unique_pair_mask(members, queries)
        candidates = [
            members.filter(is_candidate.any(axis=1)),
            queries.filter(is_candidate.any(axis=0)),
        ]
        return pa.concat_tables(candidates).drop_columns(["form", "error"])

    return filter_candidates


def _make_link_verifier(
    width: int, threshold: float
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def verify_links(members: pa.Table, queries: pa.Table) -> pa.Table:
        left = _to_scaled_matrix(members["embedding"], width)
        right = _to_scaled_matrix(queries["embedding"], width)
        cosines = left @ right.T
        cosines /= np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
        member_indices, query_indices = np.nonzero(
            (cosines >= threshold) & _unique_pair_mask(members, queries)
        )
        combined = pa.concat_tables([members, queries])
        nodes, first_row, node_indices = np.unique(
            combined["node"], return_index=True, return_inverse=True
        )
        pairs = np.array(
            [node_indices[member_indices], node_indices[len(members) + query_indices]],
            np.int32,
        )
        link_counts = np.zeros(len(nodes), np.int64)
        for src, dst in (pairs, pairs[::-1]):
            np.add.at(link_counts, src, combined["copies"].to_numpy()[first_row][dst])
        roots = nodes[arrays.label_connected_components(len(nodes), pairs)]
        return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )

    return verify_links


def _unique_pair_mask(members: pa.Table, queries: pa.Table) -> np.ndarray:
    """Return a mask that selects each pair once, since two nodes in the same list are compared in both directions."""
    return (
        members["node"].to_numpy()[:, None] > queries["node"].to_numpy()
    ) | ~queries["at_home"].to_numpy()


def _hash_vectors(embeddings: pa.Array) -> list:
    """Return each vector's digest, or null for an invalid vector (null, empty, zero or non-finite)."""
    values = embeddings.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    vectors = np.split(
        values,
        arrays.run_offsets(pc.list_value_length(embeddings).fill_null(0).to_numpy())[
            1:-1
        ],
    )
    return [
        [
            (
                hashlib.sha256(v).digest()[:16]
                if v.any() and np.isfinite(v).all()
                else None
            )
            for v in vectors
        ]
    ]


def _to_scaled_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Stack vectors as zero-padded rows, each scaled by a power of two to avoid overflow or underflow when squared."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(embeddings).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _as_bytes(rows: np.ndarray) -> pa.Array:
    return arrays.to_binary_array(
        np.ascontiguousarray(rows).ravel(), np.arange(len(rows) + 1) * rows.shape[1]
    )


def _from_bytes(column: pa.ChunkedArray) -> np.ndarray:
    return arrays.to_utf8_buffers(column.combine_chunks())[0].reshape(len(column), -1)
