"""Views over delivered game results, which may contain duplicates, corrections and rows with a missing team."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tricktally.functions.expressions import to_aliased_columns

HAS_BOTH_SIDES = "coalesce(size(winners) > 0 AND size(losers) > 0, false)"
DISTINCT_NAMES = "array_union(coalesce(winners, array()), coalesce(losers, array()))"


def filter_ratable_games(games: DataFrame) -> DataFrame:
    """Return the rows that have players on both teams."""
    return games.filter(HAS_BOTH_SIDES)


def get_latest_results(games: DataFrame) -> DataFrame:
    """Return ``game_id``, ``winners``, ``losers`` and ``draw`` from each game's row with the highest ``split_no``."""
    latest = games.groupBy("game_id").agg(
        *to_aliased_columns(result="max_by(struct(winners, losers, draw), split_no)")
    )
    return latest.select("game_id", "result.*")


def appearances(games: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode each game row into one row per distinct ``player_id``, with ``in_winners`` and ``in_losers`` flags."""
    exploded = games.withColumn("player_id", F.expr(f"explode({DISTINCT_NAMES})"))
    return exploded.select(
        *keep_cols,
        "player_id",
        *to_aliased_columns(
            in_winners="coalesce(array_contains(winners, player_id), false)",
            in_losers="coalesce(array_contains(losers, player_id), false)",
        ),
    )


def games_played(results: DataFrame) -> DataFrame:
    """Count games, wins, losses and draws per player, given one row per game. The rating job reads these counts."""
    return (
        appearances(results, "draw")
        .groupBy("player_id")
        .agg(
            *to_aliased_columns(
                games_played="count(*)",
                wins="count_if(draw = 0 AND in_winners)",
                losses="count_if(draw = 0 AND in_losers)",
                draws="count_if(draw = 1)",
            )
        )
    )


def split_summary(games: DataFrame) -> DataFrame:
    """Summarize each split: row and game counts, game id range, games seen earlier and rows with a missing team."""
    deliveries = games.groupBy("game_id", "split_no").agg(
        *to_aliased_columns(
            copies="count(*)", unratable=f"count_if(NOT {HAS_BOTH_SIDES})"
        )
    )
    deliveries = deliveries.withColumn(
        "first_split", F.min("split_no").over(Window.partitionBy("game_id"))
    )
    return deliveries.groupBy("split_no").agg(
        *to_aliased_columns(
            n_rows="sum(copies)",
            n_games="count(*)",
            min_game_id="min(game_id)",
            max_game_id="max(game_id)",
            seen_earlier="count_if(first_split < split_no)",
            unratable_rows="sum(unratable)",
        )
    )
