"""Stratified sampling and bootstrap standard errors per rating stratum and call type.

All randomness comes from hashing row keys, so results are deterministic. Duplicate rows are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tricktally.functions.calls import call_type
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.functions.statistics import poisson_draw, deterministic_uniform
from tricktally.operators.seats import deduplicate_seats
from tricktally.rating.saved import with_rating
from tricktally.schemas import SEAT_KEY

SAMPLE_SIZE = 200
NUM_RESAMPLES = 200
SEED = 1

# At most 12 groups: four strata times three call types.
_GROUP_COLUMNS = ["stratum", "call_type"]


def sample_hands_by_stratum(
    rounds: DataFrame, ratings: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample up to ``size`` hands per stratum and call type, each with an inverse-probability ``weight``.

    The rows with the smallest hashes are selected. Spark applies the rank limit in each task before the shuffle,
    so a large group is never shuffled to a single partition in full.
    """
    hands = with_rating(
        deduplicate_seats(rounds, "player", call_type=call_type()), ratings
    )
    sample_window = Window.partitionBy(*_GROUP_COLUMNS).orderBy(
        deterministic_uniform(*SEAT_KEY, seed=seed), *SEAT_KEY
    )
    sampled = hands.withColumn("place", F.row_number().over(sample_window)).filter(
        F.col("place") <= size
    )
    weights = hands.groupBy(*_GROUP_COLUMNS).agg(
        *to_aliased_columns(weight=f"greatest(count(*) / {size}, 1)")
    )
    return sampled.join(F.broadcast(weights), _GROUP_COLUMNS).select(
        *SEAT_KEY, "player", *_GROUP_COLUMNS, "weight"
    )


def bootstrap_call_success(
    rounds: DataFrame,
    ratings: DataFrame,
    resamples: int = NUM_RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute win rates per stratum and call type, with standard errors from resampling whole games.

    Uses the Poisson bootstrap: each game gets a Poisson(1) weight in each resample, so all resamples are
    aggregated in a single pass without being materialized.
    """
    hands = with_rating(
        deduplicate_seats(rounds, "player", "out_pos", call_type=call_type()), ratings
    )
    game_totals = hands.groupBy("game_id", *_GROUP_COLUMNS).agg(
        *to_aliased_columns(hands="count(*)", wins="count_if(out_pos = 1)")
    )
    # Resample 0 is the original data: every game has weight 1.
    draws = game_totals.withColumn(
        "resample", F.expr(f"explode(sequence(0, {resamples}))")
    )
    draws = with_columns(
        draws, luck=deterministic_uniform("game_id", "resample", seed=seed)
    )
    draws = with_columns(
        draws, times=F.when(F.col("resample") == 0, 1).otherwise(poisson_draw("luck"))
    )
    resample_totals = draws.groupBy(*_GROUP_COLUMNS, "resample").agg(
        *to_aliased_columns(
            hands="sum(times * hands)", wins="sum(times * wins)", n_games="count(*)"
        )
    )
    return resample_totals.groupBy(*_GROUP_COLUMNS).agg(
        *to_aliased_columns(
            hands="min_by(hands, resample)",
            n_games="max(n_games)",
            win_rate="min_by(try_divide(wins, hands), resample)",
            std_error="stddev(if(resample > 0, try_divide(wins, hands), NULL))",
        )
    )
