"""Ratings fitted to all games at once using a team Bradley-Terry model with L2 regularisation towards 1500."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tricktally.functions.elo import ELO_SCALE, INITIAL_ELO, winners_score
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.games.results import (
    appearances,
    get_latest_results,
    filter_ratable_games,
)
from tricktally.operators.lookup import LookupStrategy, lookup, measure_bytes
from tricktally.operators.parallelism import partitions_for
from tricktally.sources.scratch import cached, checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

# The fit has converged when no strength would change by more than this (under a millionth of a rating point).
TOLERANCE = 1e-9
MAX_ITERATIONS = 1000
# Maximum change in any strength per step, which keeps early steps from overshooting.
_MAX_STEP_LENGTH = 1.0


def fit_player_strengths(games: DataFrame) -> DataFrame:
    """Fit each player's ``rating`` by minimising the log loss of all games plus the sum of squared strengths.

    The model has one parameter per player, too many to hold in one process, so the strengths remain a DataFrame and
    each gradient is computed with a join and an aggregation. Steps are preconditioned by each player's curvature and
    sized by the method of Barzilai and Borwein (1988), which needs two sums per step and no line search.
    """
    design_matrix, metrics = checkpoint_with_metrics(
        _build_design_matrix(games), n="count(*)"
    )
    # The loop joins on numeric surrogate keys, which is much faster than on names. The checkpoint keeps them stable.
    aggregates = to_aliased_columns(
        n_games="count(*)", curvature="2 + sum(weight * weight) / 4"
    )
    players = checkpoint(
        with_columns(
            design_matrix.groupBy("player_id").agg(*aggregates),
            id="monotonically_increasing_id()",
        )
    )
    indexed_matrix = lookup(
        design_matrix, players.select("player_id", "id"), "player_id"
    ).drop("player_id")
    n_partitions = partitions_for(games.sparkSession, metrics["n"])
    with cached(
        indexed_matrix.repartition(n_partitions, "game_id").sortWithinPartitions(
            "game_id"
        )
    ) as partitioned_matrix:
        fitted = _minimise_loss(
            partitioned_matrix,
            players.select(
                "id", "curvature", *to_aliased_columns(strength="0D", gradient="0D")
            ),
        )
    rating = f"{INITIAL_ELO}D + {ELO_SCALE / math.log(10)}D * strength"
    return players.join(fitted, "id").select(
        "player_id", *to_aliased_columns(rating=rating), "n_games"
    )


def _build_design_matrix(games: DataFrame) -> DataFrame:
    """Return one row per game and player, with the ``weight`` of the player's strength in the winners' log-odds."""
    team_share_template = "(1 - size(array_remove({0}, player_id)) / size({0}))"
    weight = f"{team_share_template.format('winners')} - {team_share_template.format('losers')}"
    game_players = appearances(
        filter_ratable_games(get_latest_results(games)),
        "game_id",
        "winners",
        "losers",
        "draw",
    )
    return game_players.select(
        "game_id",
        "player_id",
        *to_aliased_columns(weight=weight, score=winners_score()),
    )


def _minimise_loss(design_matrix: DataFrame, state: DataFrame) -> DataFrame:
    """Run gradient descent to convergence and return the ``strength`` of each ``id``."""
    strength_lookup = LookupStrategy(
        design_matrix, "id", measure_bytes(state.select("id", "strength"))
    )
    step_size = 0.0
    for step in range(MAX_ITERATIONS):
        state, metrics = checkpoint_with_metrics(
            _take_gradient_step(state, strength_lookup, step_size),
            largest="coalesce(max(abs(gradient / curvature)), 0D)",
            along="sum(moved * change)",
            squared="sum(change * change / curvature)",
        )
        log.info("step %d: largest scaled gradient %.3g", step, metrics["largest"])
        if metrics["largest"] <= TOLERANCE:
            return state.select("id", "strength")
        proposed_step_size = metrics["along"] / metrics["squared"] if step else 1.0
        step_size = min(proposed_step_size, _MAX_STEP_LENGTH / metrics["largest"])
    raise RuntimeError(f"strengths did not settle in {MAX_ITERATIONS} steps")


def _take_gradient_step(
    state: DataFrame, strength_lookup: LookupStrategy, step_size: float
) -> DataFrame:
    """Apply one gradient descent step, then compute the new gradient and its ``change``."""
    delta = f"-{step_size!r}D * gradient / curvature"
    updated_state = state.select(
        "id",
        "curvature",
        "gradient",
        *to_aliased_columns(moved=delta, strength=f"strength + {delta}"),
    )
    log_odds = F.expr("sum(weight * strength)").over(Window.partitionBy("game_id"))
    gradient_terms = (
        strength_lookup.join(updated_state.select("id", "strength"))
        .withColumn("advantage", log_odds)
        .selectExpr("id", "weight * (1 / (1 + exp(-advantage)) - score) AS pull")
    )
    # A union and one aggregation need one fewer shuffle than joining the sums back to the state.
    passthrough_aggregates = {
        name: f"max({name})" for name in updated_state.columns[1:]
    }
    sums = (
        updated_state.unionByName(gradient_terms, allowMissingColumns=True)
        .groupBy("id")
        .agg(*to_aliased_columns(pull="sum(pull)", **passthrough_aggregates))
    )
    return with_columns(
        sums, gradient="pull + 2 * strength", change="pull + 2 * strength - gradient"
    )
