"""Find cluster cores: sets of near-duplicates that are provably similar to each other without pairwise comparison.

Take any shingle set C as the centre, and suppose a text is missing m of its shingles and has e extra ones. Two texts
have an intersection of at least |C| - m - m' shingles and a union of at most |C| + e + e'. Their Jaccard similarity is
therefore at least t if both satisfy m + t e <= (1 - t) |C| / 2, which takes one comparison per text.

The bound holds for any centre. A poor one only leaves more texts outside the core, to be compared pairwise.
"""

from __future__ import annotations

import zlib
from collections import Counter
from fractions import Fraction
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from tricktally.functions.expressions import to_aliased_columns
from tricktally.llm.documents import annotate, prefilter_by_keys, aggregate_by_key
from tricktally.llm.lsh_forest import Forest
from tricktally.operators.lookup import lookup_computed
from tricktally.sources.scratch import checkpoint

# Maximum number of texts sampled per cluster. The centre is the set of shingles found in a majority of them.
_NUM_REFERENCE_TEXTS = 15


def get_large_subtree_texts(
    subtree_nodes: DataFrame, nodes: DataFrame, keyed_docs: DataFrame
) -> DataFrame:
    """Return ``node``, ``key``, ``copies``, ``crowd`` (the cluster id) and ``text`` for the texts in large subtrees.

    ``subtree_nodes`` has their ``tree``, ``prefix`` and ``node``, ``nodes`` their keys and duplicate counts, and
    ``keyed_docs`` the texts.
    """
    members = checkpoint(_assign_clusters(subtree_nodes, nodes))
    return checkpoint(
        aggregate_by_key(
            prefilter_by_keys(keyed_docs, members), members, text="first(text)"
        ).join(members, "key")
    )


def find_cores(texts: DataFrame, forest: Forest) -> DataFrame:
    """Return each core member's ``node`` and ``key``, its in-core match count (``links``) and the core's ``root`` key.

    Each of the clustered ``texts`` is in at most one ``core``, which has two or more texts and uses its lowest node as id.
    """

    def check_membership(texts: pa.Array, centres: pa.Array) -> list:
        centre_shingles = map(
            lru_cache(maxsize=4)(_deserialize_shingles),
            (centre.as_py() for centre in centres),
        )
        return [
            [
                is_in_core(*shingle_sets, forest.threshold)
                for shingle_sets in zip(forest.shingles(texts), centre_shingles)
            ]
        ]

    with_centres = lookup_computed(texts, _centres(texts, forest), "crowd", "inner")
    flagged = annotate(
        with_centres, check_membership, ["text", "centre"], "inside boolean"
    )
    core_members = checkpoint(
        flagged.filter("inside").select("crowd", "node", "key", "copies")
    )
    cores = core_members.groupBy("crowd").agg(
        *to_aliased_columns(core="min(node)", root="min(key)", size="sum(copies)")
    )
    assignments = lookup_computed(core_members, cores, "crowd").filter("size > copies")
    return assignments.selectExpr(
        "node", "core", "key", "root", "size - copies AS links"
    )


def is_in_core(shingles: set, centre: set, threshold: float) -> bool:
    """Check whether a text is close enough to the centre to be similar to every other text that passes this check."""
    n_shared = len(shingles & centre)
    exact_threshold = Fraction(threshold)
    return (
        len(centre) - n_shared + exact_threshold * (len(shingles) - n_shared)
        <= (1 - exact_threshold) * len(centre) / 2
    )


def _assign_clusters(subtree_nodes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Assign each text a cluster id (``crowd``): the minimum key hash across its subtrees, which near-duplicates share."""
    members = checkpoint(
        subtree_nodes.join(nodes, "node").select(
            "tree", "prefix", "node", "key", "copies"
        )
    )
    min_hashes = members.groupBy("tree", "prefix").agg(
        *to_aliased_columns(draw="min(xxhash64(key))")
    )
    with_min_hash = lookup_computed(members, min_hashes, ["tree", "prefix"])
    return with_min_hash.groupBy("node", "key", "copies").agg(
        *to_aliased_columns(crowd="min(draw)")
    )


def _centres(texts: DataFrame, forest: Forest) -> DataFrame:
    """Compute the serialized ``centre`` of each cluster."""

    def compute_centre(sample: pa.Array) -> bytes:
        shingle_counts = Counter(
            shingle for shingles in forest.shingles(sample) for shingle in shingles
        )
        return _serialize_shingles(
            {
                shingle
                for shingle, count in shingle_counts.items()
                if 2 * count > len(sample)
            }
        )

    def compute_batch_centres(samples: pa.ListArray) -> list:
        return [[compute_centre(sample.values) for sample in samples]]

    # Sample the text with the lowest key hash in each bucket of a cluster; partial aggregation picks it before the shuffle.
    buckets = texts.groupBy(
        "crowd",
        *to_aliased_columns(part=f"pmod(xxhash64(key), {_NUM_REFERENCE_TEXTS})"),
    )
    sampled_texts = buckets.agg(*to_aliased_columns(text="min_by(text, xxhash64(key))"))
    cluster_samples = sampled_texts.groupBy("crowd").agg(
        *to_aliased_columns(witnesses="collect_list(coalesce(text, ''))")
    )
    return annotate(
        cluster_samples, compute_batch_centres, ["witnesses"], "centre binary"
    ).select("crowd", "centre")


def _serialize_shingles(shingles: set[tuple[bytes, ...]]) -> bytes:
    """Serialize one shingle per line, compressed because shingles repeat words and the result is joined to every text."""
    return zlib.compress(b"\n".join(sorted(map(b" ".join, shingles))))


def _deserialize_shingles(packed: bytes) -> set[tuple[bytes, ...]]:
    return {tuple(line.split()) for line in zlib.decompress(packed).split(b"\n")}
