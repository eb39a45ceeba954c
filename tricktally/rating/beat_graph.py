"""Rank players by PageRank on the win/loss graph, as a cross-check of Elo."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.games.results import (
    DISTINCT_NAMES,
    get_latest_results,
    filter_ratable_games,
)
from tricktally.operators.graph import page_rank
from tricktally.sources.scratch import checkpoint

STEPS = 20
DAMPING = 0.85


def beat_graph_rank(
    games: DataFrame, n_iterations: int = STEPS, damping: float = DAMPING
) -> DataFrame:
    """Run PageRank over loser-to-winner edges, excluding draws, so wins against strong players carry more weight."""
    decisive_games = checkpoint(
        filter_ratable_games(get_latest_results(games))
        .filter("draw = 0")
        .select("winners", "losers")
    )
    players = decisive_games.selectExpr(f"explode({DISTINCT_NAMES}) AS node")
    edges = (
        decisive_games.selectExpr("winners", "explode(array_distinct(losers)) AS src")
        .selectExpr("src", "explode(array_distinct(winners)) AS dst")
        .filter("src != dst")
    )
    return page_rank(players, edges, n_iterations, damping).withColumnRenamed(
        "node", "player_id"
    )
