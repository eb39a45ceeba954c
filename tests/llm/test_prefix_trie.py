"""Tests for the prefix trie against an in-memory reference. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from random import Random

import numpy as np

from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support.tables import dying_once
from tricktally.llm.prefix_trie import prefix_trie
from tricktally.llm.spilling_queue import SpillingQueue
from tricktally.llm.time_forward import TimeForward
from tricktally.llm.trie_report import trie_report

SCHEMA = "conv_id long, turn int, role string, text string"


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    ids_by_path = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_path[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(path[:-1] for path in ids_by_path if path)
    leaf_counts = Counter()
    bytes_saved = Counter()
    for path, ids in ids_by_path.items():
        for depth in range(len(path) + 1):
            leaf_counts[path[:depth]] += not child_counts[path]
            bytes_saved[path[:depth]] += (
                (len(ids) - 1) * len(path[-1][1].encode()) if path else 0
            )

    def build_report_row(path: tuple, ids: list[int]) -> tuple:
        terminal_ids = [
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(path)
        ]
        parent = ids_by_path[path[:-1]][0] if path else None
        digest = hashlib.sha256(",".join(terminal_ids).encode()).hexdigest()
        return (
            ids[0],
            len(path),
            parent,
            len(ids),
            child_counts[path],
            leaf_counts[path],
            bytes_saved[path],
            digest,
            len(terminal_ids),
        )

    return sorted(build_report_row(*node) for node in ids_by_path.items())


def make_turns_df(spark, conversations: dict):
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    return table(spark, Random(0).sample(rows, len(rows)), SCHEMA)


def reconstruct_conversations(trie, turns) -> dict[int, list[tuple[str, str]]]:
    nodes = {row.node: row for row in trie.with_turns(turns).collect()}

    def get_path(node) -> list:
        return (
            []
            if node.parent is None
            else [*get_path(nodes[node.parent]), (node.role, node.text)]
        )

    return {
        conv_id: get_path(nodes[node_id]) for conv_id, node_id in trie.ends.collect()
    }


def test_queue_pops_messages_up_to_key_and_spills_to_disk(tmp_path):
    rng = np.random.default_rng(1)
    dtype = np.dtype([("key", "S2"), ("value", np.int64)])
    queue, pending = SpillingQueue(dtype, capacity=130, folder=str(tmp_path)), []
    for step in range(60):
        keys = [
            bytes(pair) for pair in rng.integers([step, 0], [60, 3], (50, 2)).tolist()
        ]
        queue.push(messages := np.array([(key, step) for key in keys], dtype))
        pending += messages.tolist()
        max_key = bytes([step, 1 if step < 59 else 2])
        popped = np.concatenate(list(queue.pop_through(max_key))).tolist()
        assert sorted(popped) == sorted(
            message for message in pending if message[0] <= max_key
        )
        pending = [message for message in pending if message[0] > max_key]
    assert not pending and len(list(tmp_path.iterdir())) > 10


def test_small_trie_matches_hand_computed_report(spark):
    hello = ("user", "héllo")
    yes = ("assistant", "yes")
    conversations = {
        10: [hello, yes],
        9: [hello, yes],
        7: [hello],
        3: [hello, ("user", "yes")],
        4: [yes],
    }
    report = sorted(
        trie_report(prefix_trie(make_turns_df(spark, conversations))).collect()
    )
    assert [row[:7] for row in report] == [
        (3, 0, None, 5, 2, 3, 21),
        (3, 1, 3, 4, 2, 2, 21),
        (3, 2, 3, 1, 0, 1, 0),
        (4, 1, 3, 1, 0, 1, 0),
        (9, 2, 3, 2, 0, 1, 3),
    ]
    assert report[-1].ends_sha256 == hashlib.sha256(b"9,10").hexdigest()


def test_piece_size_is_bounded_for_skewed_and_long_conversations(
    spark, as_if_large, monkeypatch
):
    def spy_subtree_totals(self, nodes, spill, original=TimeForward.subtree_totals):
        piece_sizes.extend(
            row["count"] for row in nodes.groupBy("piece").count().collect()
        )
        return original(self, nodes, spill)

    def make_turns(length: int) -> list:
        return [("user", rng.choice(["a", "bb", "ccc"])) for _ in range(length)]

    rng = Random(2)
    prompt = [("system", "Be brief.")]
    piece_sizes = []
    long_conv = make_turns(150)
    frequent_conv = prompt + make_turns(3)
    conversations = {
        997 * n: rng.choice([frequent_conv, prompt + make_turns(6), make_turns(n % 9)])
        for n in range(-60, 140)
    }
    conversations |= {
        1: long_conv,
        2: long_conv[:100] + make_turns(30),
        3: long_conv[:70],
    }
    monkeypatch.setattr(TimeForward, "subtree_totals", spy_subtree_totals)
    ids = table(spark, [(conv_id,) for conv_id in conversations], "conv_id long")
    turns = make_turns_df(spark, conversations | {5: prompt})
    trie = prefix_trie(dying_once(turns), ids, piece_span=4, queue_messages=3)
    assert sorted(trie_report(trie).collect()) == reference_trie(conversations)
    assert reconstruct_conversations(trie, turns) == conversations
    assert max(piece_sizes) <= 16


def test_handles_edge_case_rows(spark):
    rows = [(n // 2, 0, None, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)][
        ::2
    ] + [(40, 0, None, EDGE_CASE_TEXTS[-1])]
    expected = {conv_id: [("", text or "")] for conv_id, _, _, text in rows}
    # A null turn, a duplicate row, a null conv_id, and role/text pairs that collide when concatenated.
    rows += [
        (20, 1, "a", "b"),
        (20, 1, "a", "b"),
        (20, None, "ab", ""),
        (None, 0, "a", "b"),
        (21, -5, "a", "b"),
    ]
    expected |= {20: [("ab", ""), ("a", "b"), ("a", "b")], 21: [("a", "b")]}
    # The tie-break order for equal turn numbers is unspecified, but must match in both conversations.
    rows += [(30, 0, "x", "y"), (30, 0, "x", "z"), (31, 7, "x", "z"), (31, 7, "x", "y")]
    expected |= dict.fromkeys([30, 31], [("x", "y"), ("x", "z")])
    turns = with_conflicting_columns(table(spark, rows, SCHEMA)).selectExpr(
        "*", "'mine' AS node", "'mine' AS depth"
    )
    trie = prefix_trie(turns)
    assert sorted(trie_report(trie).collect()) == reference_trie(expected)
    restored = reconstruct_conversations(trie, turns)
    assert restored[30] == restored[31]
    assert restored | dict.fromkeys([30, 31], sorted(restored[30])) == expected


def test_empty_input_yields_no_nodes_and_empty_conversations_yield_only_root(spark):
    empty_df = table(spark, [], SCHEMA)
    empty_trie = prefix_trie(empty_df)
    root_only_trie = prefix_trie(empty_df, table(spark, [(8,), (2,)], "conv_id long"))
    assert (
        trie_report(empty_trie).collect()
        == empty_trie.with_turns(empty_df).collect()
        == []
    )
    assert trie_report(root_only_trie).collect() == reference_trie({8: [], 2: []})
    assert reconstruct_conversations(root_only_trie, empty_df) == {8: [], 2: []}
