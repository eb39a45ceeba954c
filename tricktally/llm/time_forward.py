"""Compute subtree sums over a very large tree using time-forward processing (Chiang et al., 1995).

Spark sorts the nodes so that children precede their parents. A task then visits each node once: it pops the node's
messages from a priority queue, adds them to the node's own values, and enqueues the total for the parent. A task holds
at most one batch of nodes in memory, and the queue spills to storage.

The input tree is partitioned into *pieces*: connected subgraphs of bounded size, each identified by its root node.

1. Leaf pieces (those with no child pieces) are partitioned into shards and processed within each shard.
2. Their totals are summed per parent. Each inner piece is contracted to its root, and one pass runs across those roots.
3. The inner pieces receive the totals of their child pieces and are then processed within shards too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricktally.functions.expressions import with_columns
from tricktally.llm import arrays
from tricktally.llm.spilling_queue import SpillingQueue
from tricktally.operators.lookup import LookupStrategy, checkpoint_with_size

# A node's key is its *level*, which is smaller for deeper nodes, followed by a unique identifier.
LEVEL_BYTES, KEY_BYTES = 4, 16

_Spill = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TimeForward:
    """Sums the long columns ``values`` over subtrees. Queues spill to ``folder`` above ``queue_messages`` entries."""

    values: Sequence[str]
    queue_messages: int
    folder: str

    def subtree_totals(self, nodes: DataFrame, checkpoint: _Spill) -> DataFrame:
        """Replace each value in the materialised ``nodes`` with its sum over the node's subtree, including the node.

        Besides the values, ``nodes`` has four key columns: ``node``, ``parent``, ``piece`` and ``parent_piece`` (the
        piece containing the parent). Both parent columns are null at the root. Other columns are passed through.
        """
        inner_pieces, size = checkpoint_with_size(
            nodes.filter("node = piece").selectExpr("parent_piece AS piece").distinct()
        )
        piece_lookup = LookupStrategy(nodes, "piece", size)
        leaf_totals = checkpoint(
            self._within_shards(piece_lookup.join(inner_pieces, "left_anti"))
        )
        inner_nodes = checkpoint(piece_lookup.join(inner_pieces, "left_semi"))

        leaf_messages = checkpoint(
            self._summed(leaf_totals.filter("node = piece"), "parent", "parent_piece")
        )
        root_totals = self._across_roots(inner_nodes, leaf_messages)
        child_totals = self._summed(
            root_totals.select(*leaf_messages.columns).union(leaf_messages), "parent"
        )
        updated_nodes = self._plus(
            inner_nodes, child_totals.withColumnRenamed("parent", "node")
        )
        return leaf_totals.unionByName(checkpoint(self._within_shards(updated_nodes)))

    def _within_shards(self, nodes: DataFrame) -> DataFrame:
        return self._pass(
            nodes.repartition("piece"), receiver="if(node = piece, NULL, parent)"
        )

    def _across_roots(
        self, inner_nodes: DataFrame, leaf_messages: DataFrame
    ) -> DataFrame:
        """Return the root of each inner piece with its subtree totals."""
        non_roots = inner_nodes.filter("node != piece").select(
            F.col("piece").alias("node"), *self.values
        )
        sums = self._summed(
            non_roots.union(leaf_messages.select("parent_piece", *self.values)), "node"
        )
        return self._pass(
            self._plus(inner_nodes.filter("node = piece"), sums).repartition(1),
            receiver="parent_piece",
        )

    def _pass(self, nodes: DataFrame, receiver: str) -> DataFrame:
        """Run one pass per partition. ``receiver`` is a SQL expression for the node, if any, to send totals to."""
        with_receiver = with_columns(
            nodes.sortWithinPartitions("node"), receiver=receiver
        )
        return with_receiver.mapInArrow(self._pass_batches, with_receiver.schema).drop(
            "receiver"
        )

    def _pass_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        message_dtype = np.dtype(
            [("key", f"S{KEY_BYTES}"), ("totals", np.int64, (len(self.values),))]
        )
        queue = SpillingQueue(message_dtype, self.queue_messages, self.folder)
        for batch in filter(len, batches):
            keys = _keys_to_numpy(batch["node"])
            outgoing = np.empty(len(batch), message_dtype)
            outgoing["key"], has_receiver = _keys_to_numpy(batch["receiver"]), batch[
                "receiver"
            ].is_valid().to_numpy(False)
            outgoing["totals"] = np.column_stack([batch[name] for name in self.values])
            # Nodes on the same level do not depend on each other, so they are processed together.
            levels = keys.view(f">u{LEVEL_BYTES}")[:: KEY_BYTES // LEVEL_BYTES]
            ends = np.append(np.flatnonzero(np.diff(levels)) + 1, len(batch))
            for level_slice in map(slice, [0, *ends[:-1]], ends):
                for incoming in queue.pop_through(keys[level_slice][-1]):
                    np.add.at(
                        outgoing["totals"],
                        np.searchsorted(keys, incoming["key"]),
                        incoming["totals"],
                    )
                queue.push(outgoing[level_slice][has_receiver[level_slice]])
            totals = dict(zip(self.values, np.ascontiguousarray(outgoing["totals"].T)))
            yield pa.record_batch(
                {name: totals.get(name, batch[name]) for name in batch.schema.names}
            )

    def _summed(self, df: DataFrame, *group_cols: str) -> DataFrame:
        return df.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in self.values)
        )

    def _plus(self, nodes: DataFrame, increments: DataFrame) -> DataFrame:
        """Add the values in ``increments`` (one row per ``node``) to the matching nodes."""
        joined = nodes.join(
            increments.select("node", F.struct(*self.values).alias("extra")),
            "node",
            "left",
        )
        return with_columns(
            joined,
            **{name: f"{name} + coalesce(extra.{name}, 0)" for name in self.values},
        ).drop("extra")


def _keys_to_numpy(column: pa.Array) -> np.ndarray:
    """Convert binary keys to NumPy byte strings, which match Spark's sort order. Nulls become zero bytes."""
    return arrays.to_utf8_buffers(column.fill_null(bytes(KEY_BYTES)))[0].view(
        f"S{KEY_BYTES}"
    )
