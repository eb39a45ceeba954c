"""Call outcomes by the minimum number of plays needed to empty the starting hand. Duplicate rows are counted once.

The minimum is independent of suits, so it depends only on a hand's *shape*: its card count per value. Few hands within
a task share a shape, so grouping by shape would shuffle nearly every row. Instead, each hand is solved in the task that
deduplicates it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricktally.functions.calls import call_type
from tricktally.functions.cards import (
    DOG,
    DRAGON,
    MAHJONG,
    PHOENIX,
    RANKS,
    card_mask,
    of_rank,
)
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.functions.masks import count_in_mask, holds_any
from tricktally.operators.rates import share_of
from tricktally.operators.seats import deduplicate_seats
from tricktally.play import division
from tricktally.play.division import FOUR_WITH_PHOENIX, MinPlaysSolver

# Pickle the solver module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(division)

# A shape stores the card count of each of these values as an octal digit. The highest digit is for the Phoenix.
_VALUES = ([MAHJONG], *map(of_rank, RANKS))


def fewest_plays(rounds: DataFrame) -> DataFrame:
    """Return hand counts and win rates by ``n_plays`` and call type, with each call type's share within ``n_plays``."""
    seats = deduplicate_seats(
        rounds, hand=card_mask("start_cards"), call_type=call_type(), won="out_pos = 1"
    )
    solved_hands = with_fewest_plays(with_shape(seats))
    totals = solved_hands.groupBy("n_plays", "call_type").agg(
        *to_aliased_columns(hands="count(*)", wins="count_if(won)")
    )
    rates = with_columns(
        totals, share=share_of("hands", "n_plays"), win_rate="wins / hands"
    )
    return rates.select("n_plays", "call_type", "hands", "share", "wins", "win_rate")


def with_shape(hands: DataFrame) -> DataFrame:
    """Add the ``shape`` of the ``hand`` mask and ``loners``, its count of single-only cards (Dog and Dragon)."""
    digits = [
        *(count_in_mask("hand", cards) for cards in _VALUES),
        holds_any("hand", PHOENIX),
    ]
    shape = " | ".join(
        f"shiftleft(bigint({digit}), {3 * position})"
        for position, digit in enumerate(digits)
    )
    return with_columns(hands, shape=shape, loners=count_in_mask("hand", [DOG, DRAGON]))


def with_fewest_plays(shapes: DataFrame) -> DataFrame:
    """Add ``n_plays``, the minimum number of valid plays needed to empty the hand. Requires ``with_shape``."""

    def solve(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        solver = MinPlaysSolver()
        for batch in batches:
            unique_shapes, inverse_idx = np.unique(
                batch.to_numpy(), return_inverse=True
            )
            digits = unique_shapes[:, None] >> 3 * np.arange(len(_VALUES) + 1) & 7
            counts, has_phoenix = digits[:, :-1].astype(np.int8), digits[:, -1] == 1
            min_plays = solver.fewest_plays(counts) + has_phoenix
            phoenix_variants = [counts[has_phoenix] for _ in RANKS]
            for value, variant in enumerate(phoenix_variants, start=1):
                variant[:, value] = np.where(
                    variant[:, value] == 3, FOUR_WITH_PHOENIX, variant[:, value] + 1
                )
            min_variant_plays = (
                solver.fewest_plays(np.concatenate(phoenix_variants))
                .reshape(len(RANKS), -1)
                .min(axis=0)
            )
            min_plays[has_phoenix] = np.minimum(
                min_plays[has_phoenix], min_variant_plays
            )
            yield pa.array(min_plays[inverse_idx], pa.int32())

    return shapes.withColumn(
        "n_plays", F.arrow_udf(solve, "int")("shape") + F.col("loners")
    )
