"""Build a trie of conversation prefixes and measure how much text prefix deduplication would save.

A *node* is a distinct prefix of turns, and its *members* are the conversations that start with it. Texts are hashed
on read, so they are never shuffled. A node's key consists of its depth and 96 bits derived from a running sum over
the hashes of its turns and their positions. Subtree totals are computed by ``time_forward``.

The trie is partitioned into *pieces* at regular depths and below every node that many conversations continue past,
such as a common system prompt. This prevents a hot prefix or a very long conversation from landing in a single task.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.llm.time_forward import KEY_BYTES, LEVEL_BYTES, TimeForward
from tricktally.operators.lookup import lookup, lookup_computed
from tricktally.operators.sequences import Sequences
from tricktally.sources import files
from tricktally.sources.scratch import checkpoint, get_scratch_dir, spill_files

_ROOT = f"X'{'FF' * KEY_BYTES}'"
_SUMS = [f"sum_{i}" for i in range(4)]
_ROLE = "coalesce(role, '')"
_TEXT = "coalesce(text, '')"


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie stored as two DataFrames.

    ``nodes`` has the keys ``node`` and ``parent``, ``conv_id`` (the minimum member id), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (the subtree's leaf count), ``saved_tokens`` (the subtree sum of
    ``n_convs - 1`` times the UTF-8 byte length of each node's last text) and ``n_ends`` (the members that end here).
    Both parent columns are null at the root. ``ends`` maps each ``conv_id`` to its terminal ``node``.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Return ``nodes`` with each node's ``role`` and ``text``, joined from the ``turns`` used to build the trie.

        Each shared prefix is stored once: the path from the root to a terminal node reconstructs the conversation.
        Both columns are null at the root, and a turn's null role or text is returned as an empty string.
        """
        with spill_files(turns.sparkSession, "trie") as spill:
            digests = spill(_hash_turns(turns))
            numbered = _build_turn_sequences(digests).scan(
                digests, sums={"before": "1L"}
            )
            digests_by_depth = numbered.selectExpr(
                "conv_id", "before + 1 AS depth", "digest"
            )
            nodes = checkpoint(
                self.nodes.join(digests_by_depth, ["conv_id", "depth"], "left")
            )
        texts = (
            _hash_turns(turns, role=_ROLE, text=_TEXT)
            .select("conv_id", "digest", "role", "text")
            .distinct()
        )
        return lookup_computed(nodes, texts, ["conv_id", "digest"]).select(
            *self.nodes.columns, "role", "text"
        )


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    piece_span: int = 4_096,
    queue_messages: int = 1 << 20,
) -> PrefixTrie:
    """Build the prefix trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``). The root has no text.

    ``conversations`` lists the ids to include, which may have no turns, and defaults to the ids in ``turns``. Turns
    are ordered by ``turn``, nulls first, with ties broken by digest. Duplicate rows count as separate turns. A null
    role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Texts are never truncated, other
    columns are ignored regardless of name, and the result is empty if there are no conversations.

    ``piece_span`` limits both the levels and the conversations in a piece, and ``queue_messages`` limits the totals
    that a task holds in memory. Neither affects the result.
    """
    spark = turns.sparkSession
    with spill_files(spark, "trie") as spill, files.temporary_folder(
        spark, get_scratch_dir(spark), "queues"
    ) as queue_dir:
        digests = spill(_hash_turns(turns))
        conv_ids = (digests if conversations is None else conversations).selectExpr(
            "bigint(conv_id) AS conv_id"
        )
        conv_ids = spill(conv_ids.dropna().distinct())
        sequences = _build_turn_sequences(digests)
        edges = spill(
            _build_edges(
                lookup(digests, conv_ids, "conv_id", "left_semi"), conv_ids, sequences
            )
        )

        depth_sequences = replace(sequences, order=["depth"])
        partitioned_edges = _with_pieces(
            edges.filter("node IS NOT NULL"), depth_sequences, piece_span
        )
        ends = checkpoint(
            edges.filter("node IS NULL").selectExpr("conv_id", "parent AS node")
        )
        nodes = spill(_aggregate_nodes(partitioned_edges, conv_ids, ends))
        totals = TimeForward(
            ["n_leaves", "saved_tokens"], queue_messages, queue_dir
        ).subtree_totals(nodes, spill)
        return PrefixTrie(
            checkpoint(
                _with_parent_and_child_stats(totals, spill(_find_shared_parents(nodes)))
            ),
            ends,
        )


def _hash_turns(turns: DataFrame, **extra_columns: str) -> DataFrame:
    """Hash each turn and add any ``extra_columns``. The sort keys ``place`` and ``kind`` order null turns first."""
    columns = to_aliased_columns(
        conv_id="bigint(conv_id)",
        place=f"coalesce(bigint(turn), {-(1 << 63)}L)",
        kind="int(turn IS NOT NULL)",
        digest=f"unhex(left(sha2(concat(octet_length({_ROLE}), ':', {_ROLE}, {_TEXT}), 256), 32))",
        n_bytes=f"octet_length({_TEXT})",
        **extra_columns,
    )
    return turns.filter("conv_id IS NOT NULL").select(*columns)


def _build_turn_sequences(digests: DataFrame) -> Sequences:
    return Sequences.by_quantiles(digests, ["conv_id"], ["place", "kind", "digest"])


def _build_edges(
    digests: DataFrame, conv_ids: DataFrame, sequences: Sequences
) -> DataFrame:
    """Build one ``parent`` to ``node`` edge per turn, plus a terminal edge with a null ``node`` per conversation."""
    end_markers = conv_ids.select(
        "conv_id",
        *to_aliased_columns(place=f"{(1 << 63) - 1}L", kind="2", digest="X''"),
    )
    edges = sequences.scan(
        digests.unionByName(end_markers, allowMissingColumns=True),
        sums={"before": "1L"},
    )
    edges = with_columns(
        edges, term="sha2(concat(digest, binary(string(before))), 256)"
    )
    terms = {
        name: f"bigint(conv(substr(term, {8 * i + 1}, 8), 16, 10))"
        for i, name in enumerate(_SUMS)
    }

    def build_key_expr(depth: str, sums: list[str]) -> str:
        level_hex = f"lpad(hex({(1 << 8 * LEVEL_BYTES) - 1} - ({depth})), {2 * LEVEL_BYTES}, '0')"
        hash_hex = f"left(sha2(concat_ws(',', {', '.join(sums)}), 256), {2 * (KEY_BYTES - LEVEL_BYTES)})"
        return f"unhex({level_hex} || {hash_hex})"

    key_columns = to_aliased_columns(
        depth="before + 1",
        parent=f"if(before = 0, {_ROOT}, {build_key_expr('before', _SUMS)})",
        node=f"if(kind = 2, NULL, {build_key_expr('before + 1', [f'{name} + {term}' for name, term in terms.items()])})",
    )
    return (
        replace(sequences, order=["before"])
        .scan(edges, sums=terms)
        .select("conv_id", "place", "n_bytes", *key_columns)
    )


def _with_pieces(
    edges: DataFrame, depth_sequences: Sequences, piece_span: int
) -> DataFrame:
    """Add the partition keys ``piece`` and ``parent_piece`` for each edge's node and parent."""
    hot_parents = (
        edges.groupBy("parent")
        .count()
        .filter(f"count > {piece_span}")
        .selectExpr("parent", "true AS crowded")
    )
    with_roots = with_columns(
        lookup_computed(edges, hot_parents, "parent"),
        top=f"if(crowded OR (depth - 1) % {piece_span} = 0, node, NULL)",
    )
    forward_filled = depth_sequences.scan(with_roots, latest={"above": "top"})
    return with_columns(
        forward_filled,
        piece="coalesce(top, above)",
        parent_piece=f"coalesce(above, {_ROOT})",
    )


def _aggregate_nodes(
    edges: DataFrame, conv_ids: DataFrame, ends: DataFrame
) -> DataFrame:
    """Aggregate edges to one row per node, with its own contribution to ``n_leaves`` and ``saved_tokens``."""
    root_rows = conv_ids.select(
        "conv_id", *to_aliased_columns(node=_ROOT, piece=_ROOT, depth="0L", n_bytes="0")
    )
    nodes = (
        edges.unionByName(root_rows, allowMissingColumns=True)
        .groupBy("node", "parent", "piece", "parent_piece", "depth", "n_bytes")
        .agg(*to_aliased_columns(conv_id="min(conv_id)", n_convs="count(*)"))
    )
    end_counts = ends.groupBy("node").agg(*to_aliased_columns(n_ends="count(*)"))
    nodes = with_columns(
        nodes.join(end_counts, "node", "left"), n_ends="coalesce(n_ends, 0)"
    )
    return with_columns(
        nodes,
        n_leaves="bigint(n_ends = n_convs)",
        saved_tokens="(n_convs - 1) * n_bytes",
    ).drop("n_bytes")


def _find_shared_parents(nodes: DataFrame) -> DataFrame:
    """Return ``conv_id`` and ``n_children`` for parents with multiple members.

    Single-member parents are omitted because their values can be derived from their only child.
    """
    shared_nodes = nodes.filter("n_convs > 1").selectExpr("node AS parent", "conv_id")
    return (
        nodes.groupBy("parent")
        .agg(*to_aliased_columns(n_children="count(*)"))
        .join(shared_nodes, "parent")
    )


def _with_parent_and_child_stats(
    nodes: DataFrame, shared_parents: DataFrame
) -> DataFrame:
    with_child_counts = lookup(
        nodes, shared_parents.selectExpr("parent AS node", "n_children"), "node"
    )
    with_parent_ids = lookup(
        with_child_counts,
        shared_parents.selectExpr("parent", "conv_id AS parent_conv_id"),
        "parent",
    )
    return with_parent_ids.selectExpr(
        "node",
        "parent",
        "conv_id",
        "depth",
        "if(depth = 0, NULL, coalesce(parent_conv_id, conv_id)) AS parent_conv_id",
        "n_convs",
        "coalesce(n_children, n_convs - n_ends) AS n_children",
        "n_leaves",
        "saved_tokens",
        "n_ends",
    )
