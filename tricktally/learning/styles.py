"""Cluster players into playing styles by how often they call and which cards they give."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricktally.functions.cards import SPECIAL_CARDS, TOP6
from tricktally.functions.expressions import to_aliased_columns, to_sql_literals
from tricktally.operators.seats import deduplicate_seats
from tricktally.sources.scratch import checkpoint_with_metrics

NUM_STYLES = 4
MIN_HANDS = 30
# k-means can converge to a poor local minimum, so fit with several seeds and keep the lowest-cost model.
SEEDS = (1, 2)

STYLE_FEATURES = {
    "call_rate": "gr_tichu = 1 OR tichu = 1",
    "top_give_rate": f"deal_middle IN ({to_sql_literals(TOP6)})",
    "special_away_rate": f"deal_left IN ({to_sql_literals(SPECIAL_CARDS)}) OR deal_right IN ({to_sql_literals(SPECIAL_CARDS)})",
}


def learn_player_styles(
    rounds: DataFrame, n_styles: int = NUM_STYLES, min_hands: int = MIN_HANDS
) -> DataFrame:
    """Compute ``STYLE_FEATURES`` for players with at least ``min_hands`` hands and run k-means on their z-scores."""
    rates = (
        deduplicate_seats(rounds, "player", **STYLE_FEATURES)
        .groupBy("player")
        .agg(
            *to_aliased_columns(
                hands="count(*)",
                **{
                    feature: f"count_if({feature}) / count(*)"
                    for feature in STYLE_FEATURES
                },
            )
        )
        .filter(F.col("hands") >= min_hands)
        .drop("hands")
    )
    players, metrics = checkpoint_with_metrics(
        rates,
        n="count(*)",
        **{f"mean_{feature}": f"avg({feature})" for feature in STYLE_FEATURES},
        **{
            f"spread_{feature}": f"if(min({feature}) < max({feature}), stddev_pop({feature}), NULL)"
            for feature in STYLE_FEATURES
        },
    )
    if metrics["n"] < 2:
        return players.withColumn("style", F.lit(0))
    z_scores = (
        (
            (F.col(feature) - metrics[f"mean_{feature}"]) / metrics[f"spread_{feature}"]
            if metrics[f"spread_{feature}"]
            else F.lit(0.0)
        )
        for feature in STYLE_FEATURES
    )
    scaled = players.withColumn("features", array_to_vector(F.array(*z_scores)))
    models = [
        KMeans(k=n_styles, seed=seed, maxIter=100, tol=1e-3, predictionCol="style").fit(
            scaled
        )
        for seed in SEEDS
    ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(scaled)
        .drop("features")
    )
