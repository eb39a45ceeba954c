"""Graph algorithms as iterative joins. Each iteration is checkpointed; ``LookupStrategy`` handles skew from hubs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.operators.lookup import (
    LookupStrategy,
    lookup,
    lookup_computed,
    measure_bytes,
    checkpoint_with_size,
)
from tricktally.operators.parallelism import partitions_for
from tricktally.sources.scratch import (
    cached,
    checkpoint,
    checkpoint_with_metrics,
    spill_files,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component`` (identified by its smallest node) and the component's ``size``.

    Edges (``src``, ``dst``) are undirected. Each iteration contracts the graph by relabelling every node with the
    minimum of itself and its neighbours, until no edges remain. Two iterations with the same node ordering contract any
    star. The ordering is then re-randomised, so that a constant fraction of the nodes is eliminated and even long paths
    take logarithmically many iterations (Bögeholz, Brand and Todor, 2020). A self-loop only declares its node.
    """
    mappings = []
    # Spill to files: checkpoints would propagate size estimates, whose digit count multiplies with each round of joins.
    with spill_files(edges.sparkSession, "graph") as spill:
        edges = spill(_to_undirected(edges))
        while (n_edges := edges.count()) or not mappings:
            # The graph shrinks quickly, so scale the partition count down with it.
            n_partitions = partitions_for(edges.sparkSession, n_edges)
            mapping = checkpoint_with_size(
                _min_neighbours(edges, order=len(mappings) // 2).coalesce(n_partitions)
            )
            mappings.append(mapping)
            contracted = _relabel_nodes(
                _relabel_nodes(edges, "src", *mapping), "dst", *mapping
            ).filter("src != dst")
            edges = spill(_to_undirected(contracted).coalesce(n_partitions))

    # Compose the mappings from last to first; a label missing from a later mapping is already final.
    labels, size_bytes = mappings.pop()
    for prev_mapping, prev_bytes in reversed(mappings):
        labels = checkpoint(_relabel_nodes(prev_mapping, "label", labels, size_bytes))
        size_bytes = prev_bytes
    components = labels.groupBy("label").agg(
        *to_aliased_columns(component="min(node)", size="count(*)")
    )
    return lookup_computed(labels, components, "label").select(
        "node", "component", "size"
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` over edges (``src``, ``dst``) in a fixed number of iterations.

    Nodes are deduplicated, and each edge is weighted by its number of occurrences. The score of dangling nodes (those
    without outgoing edges) is redistributed across all nodes, so the scores always sum to one.
    """
    # Joining on numeric ids in the loop is much faster than joining on names. The checkpoint keeps the ids stable.
    ids, metrics = checkpoint_with_metrics(
        with_columns(nodes.distinct(), id="monotonically_increasing_id()"), n="count(*)"
    )
    n_nodes = metrics["n"]
    scores = ids.select(
        *to_aliased_columns(src="id", score=f"try_divide(1D, {n_nodes})")
    )
    with cached(_normalize_edge_weights(edges, ids)) as transitions:
        src_lookup = LookupStrategy(transitions, "src", measure_bytes(scores))
        for _ in range(iterations if n_nodes else 0):
            sums = (
                src_lookup.join(scores)
                .groupBy("dst")
                .agg(*to_aliased_columns(received=f"{damping!r}D * sum(share * score)"))
            )
            sums, metrics = checkpoint_with_metrics(sums, total="sum(received)")
            # Distribute the remaining score (teleportation and dangling nodes) uniformly.
            scores = sums.select(
                *to_aliased_columns(
                    src="dst", score=f"received + {(1 - metrics['total']) / n_nodes!r}D"
                )
            )
    return ids.join(scores.withColumnRenamed("src", "id"), "id").select("node", "score")


def _normalize_edge_weights(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Return distinct id edges with their ``share`` of the source's weight, plus a zero-weight self-loop per node."""
    for column in ("src", "dst"):
        edges = with_columns(
            lookup(edges, ids.withColumnRenamed("node", column), column),
            **{column: "id"},
        ).drop("id")
    weights = checkpoint(
        edges.groupBy("src", "dst").agg(*to_aliased_columns(weight="count(*)"))
    )
    out_degrees = weights.groupBy("src").agg(
        *to_aliased_columns(outgoing="sum(weight)")
    )
    transitions = lookup_computed(weights, out_degrees, "src").selectExpr(
        "src", "dst", "weight / outgoing AS share"
    )
    return transitions.union(ids.selectExpr("id", "id", "0D"))


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def _min_neighbours(edges: DataFrame, order: int) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours: by value if ``order`` is 0, else by seeded hash."""
    priorities = {
        column: f"xxhash64({order}, {column})" if order else "0"
        for column in ("src", "dst")
    }
    sort_keys = (
        f"named_struct('draw', {priority}, 'node', {column})"
        for column, priority in priorities.items()
    )
    endpoints = edges.selectExpr(
        "explode(array(src, dst)) AS node", f"least({', '.join(sort_keys)}) AS ticket"
    )
    return endpoints.groupBy("node").agg(*to_aliased_columns(label="min(ticket).node"))


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, mapping_bytes: int
) -> DataFrame:
    joined = LookupStrategy(df, column, mapping_bytes).join(
        mapping.selectExpr(f"node AS {column}", "label AS _label")
    )
    return with_columns(joined, **{column: f"coalesce(_label, {column})"}).drop(
        "_label"
    )
