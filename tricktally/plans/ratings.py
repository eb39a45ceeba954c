"""Jobs that compute, store and publish Elo ratings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tricktally import schemas
from tricktally.functions.elo import MIN_GAMES
from tricktally.functions.expressions import to_aliased_columns
from tricktally.games.fingerprints import collect_fingerprints, compute_fingerprints
from tricktally.games.results import appearances, games_played, filter_ratable_games
from tricktally.plans.games import write_outcomes
from tricktally.rating.elo import continued_ratings, filter_established_players
from tricktally.rating.ledger import RatingLedger
from tricktally.rating.replay import Replay
from tricktally.rating.standings import Standings
from tricktally.sources import files
from tricktally.sources.deliveries import read_deliveries
from tricktally.sources.tables import read_validated, read_optional, save

log = logging.getLogger(__name__)


def publish_ratings(
    spark: SparkSession,
    games: str,
    counts: str,
    output: str,
    saved: str | None = None,
    min_games: int = MIN_GAMES,
) -> DataFrame:
    """Apply all delivered games to the saved ratings and publish the ratings of players with enough games.

    Unreadable counts fail the job. An unreadable game dataset is skipped with a warning, unless all are unreadable.
    Without saved ratings every player starts at 1500. If there are no ratings, existing output is left unchanged.
    """
    game_counts_df = read_validated(spark, counts, schemas.PLAYER_GAMES)
    saved_ratings_df = read_optional(spark, saved, schemas.RATINGS)
    results_df = read_deliveries(spark, games).usable_games()
    published_df = filter_established_players(
        continued_ratings(results_df, saved_ratings_df), game_counts_df, min_games
    )
    if saved_ratings_df.isEmpty() and filter_ratable_games(results_df).isEmpty():
        log.warning(
            "no saved ratings and no games to rate; nothing is written to %s", output
        )
        return published_df
    return save(published_df, output)


def rate_outcomes(
    spark: SparkSession,
    outcomes: str,
    counts: str,
    output: str,
    saved: str | None = None,
    min_games: int = MIN_GAMES,
) -> DataFrame:
    """Apply a directory of current or legacy outcome datasets to the saved ratings and publish the result.

    Datasets are applied in name order, and any with an unreadable part file is skipped entirely, with a warning.
    ``n_games`` is the number of games in these datasets that include the player.
    """
    game_counts_df = read_validated(spark, counts, schemas.PLAYER_GAMES)
    results_df = read_deliveries(spark, outcomes).usable_games()
    ratings_df = continued_ratings(
        results_df, read_optional(spark, saved, schemas.RATINGS)
    )
    appearances_df = (
        appearances(results_df, "game_id")
        .groupBy("player_id")
        .agg(*to_aliased_columns(n_games="count(DISTINCT game_id)"))
    )
    published_df = filter_established_players(
        ratings_df, game_counts_df, min_games
    ).join(appearances_df, "player_id", "left")
    return save(published_df.fillna(0, "n_games"), output)


def rate_archive(
    spark: SparkSession, rounds: str, output: str, min_games: int = MIN_GAMES
) -> DataFrame:
    """Rate players directly from a round archive, writing ``output``/games, games_played and ratings."""
    results_df = filter_ratable_games(
        write_outcomes(spark, rounds, files.join(output, "games"))
    )
    game_counts_df = save(games_played(results_df), files.join(output, "games_played"))
    ratings_df = Replay(results_df, order=["game_id"]).ratings()
    return save(
        filter_established_players(ratings_df, game_counts_df, min_games),
        files.join(output, "ratings"),
    )


def resume_ratings(
    spark: SparkSession,
    games: str,
    output: str,
    saved: str | None = None,
    splits_at_once: int = 12,
    rerate: bool = False,
) -> DataFrame:
    """Apply unprocessed games to the ratings at ``output`` and return the changes made by each split.

    The table is initialized from ``saved`` and updated after each split. An interrupted job resumes after the last
    committed split. A backlog is processed in batches of ``splits_at_once``, so at most one batch of work is lost.
    If games were appended to the latest rated split, only those are applied; if they were inserted elsewhere in it,
    the split is recomputed. Any other change to rated splits, or an out-of-order split, fails the job unless ``rerate``
    allows recomputing from that point. An unreadable dataset always fails the job.
    """
    results_df = _read_all_games(spark, games)
    ledger = RatingLedger(
        spark, output, read_optional(spark, saved, schemas.RATINGS), rerate
    )
    fingerprints = collect_fingerprints(compute_fingerprints(results_df))
    if extended_split := ledger.grown_split(fingerprints):
        ledger.extend(results_df, extended_split)
    pending_splits = list(ledger.make_way(fingerprints).items())
    for offset in range(0, len(pending_splits), splits_at_once):
        ledger.advance(
            results_df, dict(pending_splits[offset : offset + splits_at_once])
        )
    return ledger.history.read().select("split_no", "player_id", "elo", "inserted")


def rerate_late_games(
    spark: SparkSession,
    games: str,
    output: str,
    saved: str | None = None,
    splits_at_once: int = 12,
) -> DataFrame:
    """Maintain ratings in play order despite late-arriving or corrected results; return them as of each delivery.

    Each game counts once, using its latest result that has both teams. ``games`` must hold all deliveries to date, but
    games are replayed only from the earliest change onward, even when a rated split has changed. An interruption loses
    at most ``splits_at_once`` deliveries of work. The latest ratings are written to ``output``/ratings.
    """
    results_df = _read_all_games(spark, games)
    standings = Standings(spark, output, read_optional(spark, saved, schemas.RATINGS))
    standings.update(results_df, splits_at_once)
    save(standings.current(), files.join(output, "ratings"))
    return standings.by_delivery()


def _read_all_games(spark: SparkSession, path: str) -> DataFrame:
    """Read all game datasets, raising ``SchemaError`` if any is unreadable.

    For stored ratings, skipping a dataset would look as if its games had been deleted.
    """
    deliveries = read_deliveries(spark, path)
    if deliveries.skipped:
        raise schemas.SchemaError(
            f"unreadable game results: {', '.join(deliveries.skipped)}"
        )
    return deliveries.games
