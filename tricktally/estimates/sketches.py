"""Counts and quantiles from mergeable sketches, so each task emits only a fixed-size summary.

Input rows are not deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tricktally.functions.expressions import to_aliased_columns
from tricktally.games.results import DISTINCT_NAMES
from tricktally.rating.saved import with_rating

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
CUTOFF_PERCENTS = (1, 5, 10, 25, 50, 75, 90, 95, 99)
COMMON_PLAY_SHARE = 0.001


def approx_active_players(games: DataFrame) -> DataFrame:
    """Estimate distinct player and partnership counts, per split and cumulatively."""
    pair_hashes = (
        f"if(size({side}) = 2 AND array_min({side}) != array_max({side}), xxhash64(sort_array({side})), NULL)"
        for side in ("winners", "losers")
    )
    # Hash names first: the sketch ignores empty strings, but an empty name counts as a player.
    hashed_items = games.selectExpr(
        "split_no",
        f"transform({DISTINCT_NAMES}, name -> xxhash64(name)) AS player",
        f"array({', '.join(pair_hashes)}) AS pair",
    ).selectExpr("split_no", "posexplode(arrays_zip(player, pair)) AS (place, item)")
    sketches = hashed_items.groupBy("split_no").agg(
        *to_aliased_columns(
            n_rows="count_if(place = 0)",
            players=f"hll_sketch_agg(item.player, {HLL_PRECISION})",
            partnerships=f"hll_sketch_agg(item.pair, {HLL_PRECISION})",
        )
    )
    # An unpartitioned window is safe here because there is only one row per split.
    cumulative_window = Window.orderBy("split_no")
    estimates = {}
    for name in ("players", "partnerships"):
        estimates[name] = F.hll_sketch_estimate(name)
        estimates[f"{name}_so_far"] = F.hll_sketch_estimate(
            F.hll_union_agg(name).over(cumulative_window)
        )
    return sketches.select("split_no", "n_rows", *to_aliased_columns(**estimates))


def approx_rating_cutoffs(
    ratings: DataFrame, rounds: DataFrame, percentiles: Sequence[int] = CUTOFF_PERCENTS
) -> DataFrame:
    """Estimate rating quantiles over players and over hands played by rated players."""
    rated_hands = with_rating(rounds.select("player"), ratings).filter(
        "elo IS NOT NULL"
    )
    elo_values = ratings.selectExpr("'players' AS population", "elo").union(
        rated_hands.selectExpr("'hands'", "elo")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = elo_values.groupBy("population").agg(
        *to_aliased_columns(
            n_values="count(*)",
            cutoffs=F.percentile_approx("elo", probabilities, QUANTILE_ACCURACY),
        )
    )
    exploded = quantiles.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct")
    )
    return exploded.selectExpr("population", "pct", "n_values", "cutoffs[place] AS elo")


def approx_common_plays(
    turns: DataFrame, min_support: float = COMMON_PLAY_SHARE
) -> DataFrame:
    """Return the plays with a relative frequency of at least ``min_support``, and their counts.

    A heavy-hitter sketch produces a bounded candidate list with no false negatives. A second pass counts only those
    candidates, so the long tail of rare plays is never shuffled and the reported counts are exact.
    """
    plays = turns.filter("cards_played IS NOT NULL").selectExpr(
        "array_join(sort_array(cards_played), ' ') AS play"
    )
    candidates = plays.freqItems(["play"], min_support / 2).selectExpr(
        "explode(play_freqItems) AS candidate"
    )
    counts = (
        plays.join(F.broadcast(candidates), F.col("play") == F.col("candidate"), "left")
        .groupBy(F.col("candidate").alias("play"))
        .agg(*to_aliased_columns(occurrences="count(*)"))
        .withColumn("n_plays", F.sum("occurrences").over(Window.partitionBy()))
    )
    return counts.filter(
        F.col("play").isNotNull()
        & (F.col("occurrences") / F.col("n_plays") >= min_support)
    )
