"""Estimate the point value of each card in the starting hand with ridge regression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tricktally.functions.cards import DECK, card_mask
from tricktally.functions.expressions import to_aliased_columns
from tricktally.operators.seats import pivot_complete_rounds, explode_seats
from tricktally.reports.calls import MARGIN
from tricktally.schemas import DOUBLE, LONG, TEXT, build_schema
from tricktally.sources.literals import create_local_dataframe

RIDGE_PENALTY = 0.001

_RESULT_SCHEMA = build_schema({"card": TEXT, "hands": LONG, "card_value": DOUBLE})


def learn_card_values(rounds: DataFrame, penalty: float = RIDGE_PENALTY) -> DataFrame:
    """Fit the 56 card values whose sum over a hand best predicts its score margin over the opponents.

    The fit is exact and takes one pass: tasks accumulate the normal equations, whose size depends only on the deck.
    """
    hands = explode_seats(
        pivot_complete_rounds(rounds, "score", hand=card_mask("start_cards"))
    )
    gram = _compute_gram_matrix(
        hands.select(*to_aliased_columns(hand="hand[seat]", margin=MARGIN))
    )
    n = len(DECK)
    xtx = gram[:n, :n]
    xty = gram[:n, n]
    n_rows = max(gram[-1, -1], 1)
    coefficients = np.linalg.solve(xtx / n_rows + penalty * np.eye(n), xty / n_rows)
    counts = xtx.diagonal().astype(np.int64)
    return create_local_dataframe(
        rounds.sparkSession,
        zip(DECK, counts.tolist(), coefficients.tolist()),
        _RESULT_SCHEMA,
    )


def _compute_gram_matrix(hands: DataFrame) -> np.ndarray:
    """Compute X'X, where each row of X holds a hand's 56 card indicators, its margin and a constant 1."""
    n_cards = len(DECK)
    n_cols = n_cards + 2

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((n_cols, n_cols))
        for batch in batches:
            indicators = batch["hand"].to_numpy()[:, None] >> np.arange(n_cards) & 1
            x = np.column_stack(
                [indicators, batch["margin"].to_numpy(), np.ones(len(batch))]
            )
            partial_gram += x.T @ x
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "total": partial_gram.ravel()}
        )

    cells = (
        hands.mapInArrow(compute_partial_gram, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
        .collect()
    )
    gram = np.zeros(n_cols * n_cols)
    for cell, total in cells:
        gram[cell] = total
    return gram.reshape(n_cols, n_cols)
