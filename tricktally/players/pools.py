"""Player pools: connected components of players linked by games. Ratings are only comparable within a pool."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.games.results import DISTINCT_NAMES
from tricktally.operators.graph import connected_components


def player_pools(games: DataFrame) -> DataFrame:
    """Return each player's pool, identified by its first player, and the pool size."""
    # Linking all players in a game to one of them yields the same components as linking every pair.
    edges = games.selectExpr(f"{DISTINCT_NAMES} AS names").selectExpr(
        "array_min(names) AS src", "explode(names) AS dst"
    )
    return connected_components(edges).toDF("player_id", "pool_id", "pool_size")
