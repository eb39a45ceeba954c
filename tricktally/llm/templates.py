"""Prefix filtering to rule out pages that share a template but are not similar, without pairwise comparisons.

Such pages land in the same LSH subtrees as near-duplicates. But to reach similarity t, two texts must share
2t / (1 + t) of the smaller text's shingles (Xiao et al., 2008). A text is *isolated* if fewer than that are *common*,
meaning they have a high document frequency among the texts in oversized subtrees. Two isolated texts can therefore be
similar only if the larger contains one of the smaller text's rarest shingles.

Texts linked by those shingles form a connected component (the ``clan`` column). Isolated texts only need to be compared
with each other within a component, and most belong to none.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.llm.documents import annotate
from tricktally.llm.lsh_forest import Forest
from tricktally.operators.graph import connected_components
from tricktally.operators.lookup import lookup_computed

# Prevents floating-point rounding from increasing the overlap required of a pair.
_JUST_UNDER_ONE = 1 - 1e-12


def find_isolated_texts(
    texts: DataFrame,
    forest: Forest,
    max_doc_freq: int,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``node`` and component id (``clan``, null if none) of each isolated text.

    A shingle is common if it occurs in more than ``max_doc_freq`` texts.
    Shingles are shuffled as hashes. A collision only makes a shingle appear shared, so it cannot hide a match.
    """

    def hash_shingles(batch: pa.Array) -> list:
        return [
            [
                [_hash(shingle) for shingle in shingles]
                for shingles in forest.shingles(batch)
            ]
        ]

    hashed = checkpoint(
        annotate(texts, hash_shingles, ["text"], "hashes array<long>").select(
            "node", "hashes"
        )
    )
    min_overlap_ratio = 2 * forest.threshold / (1 + forest.threshold) * _JUST_UNDER_ONE
    with_min_overlap = with_columns(
        hashed, needed=f"ceil(size(hashes) * {min_overlap_ratio}D)"
    )
    postings = with_min_overlap.selectExpr(
        "node", "needed", "explode(hashes) AS shingle"
    )
    shared = (
        postings.groupBy("shingle")
        .agg(*to_aliased_columns(holders="count(*)", first_holder="min(node)"))
        .filter("holders > 1")
    )
    text_stats = (
        lookup_computed(postings, shared, "shingle")
        .groupBy("node", "needed")
        .agg(
            *to_aliased_columns(
                common=f"count_if(holders > {max_doc_freq})",
                rare=f"sort_array(collect_list(if(holders <= {max_doc_freq}, struct(holders, shingle, first_holder), NULL)))",
            )
        )
    )
    isolated = checkpoint(text_stats.filter("common < needed"))

    # Prefix filter: a similar text misses at most (shared - needed) shingles, so any longer prefix contains a match.
    prefix_shingles = isolated.selectExpr(
        "inline(slice(rare, 1, int(greatest(common + size(rare) - needed + 1, 0))))"
    )
    prefix_postings = isolated.selectExpr("node", "inline(rare)").join(
        prefix_shingles, "shingle", "left_semi"
    )
    edges = checkpoint(
        prefix_postings.selectExpr("node AS src", "first_holder AS dst").distinct()
    )
    if edges.isEmpty():
        return isolated.selectExpr("node", "bigint(NULL) AS clan")
    return isolated.join(connected_components(edges), "node", "left").selectExpr(
        "node", "component AS clan"
    )


def _hash(shingle: tuple[bytes, ...]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(shingle)) >> 1
