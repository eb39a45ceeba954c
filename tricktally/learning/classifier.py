"""Shared modelling utilities: the train/holdout split, hand features and logistic regression."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tricktally.functions.cards import SPECIAL_CARDS, of_rank
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.functions.masks import (
    count_in_mask,
    holds_any,
    holds_bomb,
    ranks_held,
    straight_starts,
)

# Split by game, since hands from the same game are not independent. All non-holdout games are used for training.
HOLDOUT_FILTER = "game_id % 5 = 0"
TRAINING_FILTER = f"NOT ({HOLDOUT_FILTER})"

RIDGE_PENALTY = 1e-3
MAX_ITERATIONS = 30
# Low ranks are worth about the same, so they share their weights.
_RANK_GROUPS = (
    ("2", "3", "4"),
    ("5", "6", "7"),
    ("8", "9", "10"),
    ("B",),
    ("D",),
    ("K",),
    ("A",),
)


def with_features(df: DataFrame, **further: str) -> DataFrame:
    """Add a ``features`` array: hand-strength features from the ``hand`` bitmask, followed by those in ``further``.

    Hand features cover special cards, ranks and how few plays it takes to shed the cards.
    """
    hand_features = {
        **{card: holds_any("hand", card) for card in SPECIAL_CARDS},
        **{
            f"ranks_from_{ranks[0]}": count_in_mask(
                "hand", chain.from_iterable(map(of_rank, ranks))
            )
            for ranks in _RANK_GROUPS
        },
        **{
            f"held_{count}_times": f"bit_count({ranks_held('hand', count)})"
            for count in (1, 2, 3)
        },
        "straights": f"bit_count({straight_starts('ranks')})",
        "bomb": holds_bomb("hand"),
    }
    # A non-nullable hand needs no null checks, which keeps the generated code small enough for the JVM to compile.
    hands = with_columns(
        with_columns(df, hand="coalesce(hand, 0)"), ranks=ranks_held("hand")
    )
    return with_columns(hands, features=feature_array_sql({**hand_features, **further}))


def feature_array_sql(features: Mapping[str, str]) -> str:
    """Return SQL that assembles the features, in order, into an array of doubles, replacing nulls with 0."""
    return f"array({', '.join(f'coalesce(double({expr}), 0D)' for expr in features.values())})"


def fit_logistic(training: DataFrame, label_col: str) -> Column:
    """Fit a logistic regression and return P(``label_col`` = 1) as an expression over the ``features`` array.

    Scoring then runs as plain arithmetic in Spark's generated code. If the training data does not contain both
    classes, return the smoothed positive rate as a constant.
    """
    n_rows, n_positives = training.selectExpr(
        "count(*)", f"count_if({label_col} = 1)"
    ).first()
    if n_positives in (0, n_rows):
        return F.lit((n_positives + 1) / (n_rows + 2))
    estimator = LogisticRegression(
        regParam=RIDGE_PENALTY, maxIter=MAX_ITERATIONS, tol=1e-5
    )
    model = estimator.fit(
        training.select(
            *to_aliased_columns(label=label_col, features=array_to_vector("features"))
        )
    )
    terms = (
        f"{coefficient!r}D * features[{i}]"
        for i, coefficient in enumerate(model.coefficients.toArray().tolist())
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept!r}D + {' + '.join(terms)})))")
