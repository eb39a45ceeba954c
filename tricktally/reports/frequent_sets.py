"""Frequent itemset mining over the cards in winning hands.

FP-growth is a poor fit for this data: each card appears in a quarter of all hands, and a task would have to hold a
tree of all of them. Itemsets are therefore extended level by level, one card at a time. Each pass counts candidates
within each partition and shuffles only the partial counts. The minimum support bounds the number of frequent itemsets
regardless of the number of hands, so the results of one pass can safely be collected and sent to the next.

Duplicate rows are counted once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricktally.operators.seats import deduplicate_seats
from tricktally.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from tricktally.sources.literals import create_local_dataframe
from tricktally.sources.scratch import checkpoint_with_metrics

MIN_SUPPORT = Fraction(2, 100)
MIN_HANDS = 5

_RESULT_SCHEMA = build_schema(
    {"card_set": TEXT, "n_cards": INT, "hands": LONG, "support": DOUBLE}
)


def frequent_winning_sets(
    rounds: DataFrame, min_support: Fraction = MIN_SUPPORT, min_hands: int = MIN_HANDS
) -> DataFrame:
    """Return the frequent card sets in starting hands that went out first, with their count and support."""
    winning_hands = deduplicate_seats(
        rounds.filter("out_pos = 1"), hand="array_distinct(start_cards)"
    ).select("hand")
    hands, metrics = checkpoint_with_metrics(winning_hands, total="count(*)")
    total = metrics["total"]
    min_count = max(min_hands, math.ceil(min_support * total))
    card_counts_df = (
        hands.select(F.explode("hand").alias("card")).groupBy("card").count()
    )
    counts = dict(card_counts_df.filter(F.col("count") >= min_count).collect())
    cards = sorted(counts)
    level = {(card_idx,): counts[card] for card_idx, card in enumerate(cards)}
    itemset_counts = {}
    while level:
        itemset_counts |= level
        level = _extend_itemsets(hands, cards, list(level), min_count)
    rows = (
        (" ".join(cards[card_idx] for card_idx in itemset), len(itemset), n, n / total)
        for itemset, n in itemset_counts.items()
    )
    return create_local_dataframe(rounds.sparkSession, rows, _RESULT_SCHEMA)


def _extend_itemsets(
    hands: DataFrame, cards: list[str], itemsets: list[tuple[int, ...]], min_count: int
) -> dict[tuple[int, ...], int]:
    """Extend each itemset with each higher-indexed card and return the frequent candidates with their counts."""

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(itemsets), len(cards)), dtype=np.int64)
        for batch in batches:
            card_indices = pc.index_in(
                pc.list_flatten(batch["hand"]), value_set=pa.array(cards)
            ).fill_null(len(cards))
            membership = np.zeros((len(cards) + 1, len(batch)), dtype=bool)
            membership[
                card_indices.to_numpy(),
                pc.list_parent_indices(batch["hand"]).to_numpy(),
            ] = True
            bitmaps = np.packbits(membership[:-1], axis=1)
            for itemset_idx, itemset in enumerate(itemsets):
                extensions = slice(itemset[-1] + 1, None)
                matches = bitmaps[extensions] & np.bitwise_and.reduce(
                    bitmaps[list(itemset)]
                )
                totals[itemset_idx, extensions] += np.bitwise_count(matches).sum(
                    axis=1, dtype=np.int64
                )
        set_no, card_no = totals.nonzero()
        yield pa.record_batch(
            {"set_no": set_no, "card_no": card_no, "hands": totals[set_no, card_no]}
        )

    partial_counts = hands.mapInArrow(
        count_candidates, "set_no bigint, card_no bigint, hands bigint"
    )
    frequent = (
        partial_counts.groupBy("set_no", "card_no")
        .agg(F.sum("hands").alias("hands"))
        .filter(F.col("hands") >= min_count)
    )
    return {
        (*itemsets[set_no], card_no): n for set_no, card_no, n in frequent.collect()
    }
