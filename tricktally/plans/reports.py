"""Jobs that produce the reports, from stored rounds or end to end from raw logs."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tricktally import schemas
from tricktally.games.outcomes import game_outcomes
from tricktally.ingest.cutting import split_logs_into_rounds
from tricktally.ingest.rounds import parse_rounds
from tricktally.ingest.verdicts import Ingested, prepare_for_write
from tricktally.rating.elo import continued_ratings, filter_established_players
from tricktally.reports import cards, exchange, hand_quality, special_cards, study
from tricktally.sources import files
from tricktally.sources.legacy import read_rounds
from tricktally.sources.logs import read_logs
from tricktally.sources.tables import read_back, read_validated, read_optional, save

log = logging.getLogger(__name__)


def full_report(spark: SparkSession, rounds: str, ratings: str) -> DataFrame:
    """Report win and call rates by hand quality from stored rounds and ratings."""
    return hand_quality.full_report(
        read_rounds(spark, rounds), read_validated(spark, ratings, schemas.RATINGS)
    )


def special_cards_report(
    spark: SparkSession, rounds: str, ratings: str, whole_round: bool = False
) -> DataFrame:
    """Report on special cards given to opponents, using stored rounds and ratings."""
    ratings_df = read_validated(spark, ratings, schemas.RATINGS)
    return special_cards.special_cards_report(
        read_rounds(spark, rounds), ratings_df, whole_round
    )


def top_cards_report(spark: SparkSession, rounds: str) -> DataFrame:
    """Report the most frequent cards in hands that went out first, using a stored round archive."""
    return cards.top_cards_report(read_rounds(spark, rounds))


def given_ranks_report(spark: SparkSession, rounds: str) -> DataFrame:
    """Report how often each rank is given in each direction, using a stored round archive."""
    return exchange.pass_rank_freq(read_rounds(spark, rounds))


def study_archive(
    spark: SparkSession, rounds: str, ratings: str, output: str
) -> DataFrame:
    """Write and print the rates, top cards and given ranks reports for a round archive; return them as one DataFrame.

    Both inputs may have current or legacy column names. Existing reports under ``output`` are overwritten.
    """
    report_df = study.build_report_lines(
        save(full_report(spark, rounds, ratings), files.join(output, study.RATES)),
        save(top_cards_report(spark, rounds), files.join(output, study.TOP_CARDS)),
        save(given_ranks_report(spark, rounds), files.join(output, study.GIVEN_RANKS)),
    )
    print(study.format_report(report_df))
    return report_df


def logs_to_report(
    spark: SparkSession, logs: str, counts: str, output: str, saved: str | None = None
) -> DataFrame:
    """Build rounds, games, published ratings and the rate report from raw logs, writing each under ``output``.

    A restart with the same ``output`` reuses the committed stages and recomputes the rest.
    """

    def load_or_compute(stage_name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        path = files.join(output, stage_name)
        if files.is_committed(spark, path):
            log.info("reusing %s", path)
            return spark.read.parquet(path)
        return save(compute(), path)

    game_counts_df = read_validated(spark, counts, schemas.PLAYER_GAMES)
    saved_ratings_df = read_optional(spark, saved, schemas.RATINGS)
    parsed_df = prepare_for_write(
        parse_rounds(split_logs_into_rounds(read_logs(spark, logs))), schemas.ROUNDS
    )
    rounds_path = files.join(output, "rounds")
    if not files.is_committed(spark, rounds_path):
        save(parsed_df, rounds_path, partition_by=["verdict"])
    rounds_df = Ingested.of(read_back(spark, rounds_path, parsed_df.schema)).rows
    games_df = load_or_compute(
        "games", lambda: game_outcomes(rounds_df, per=["split_no"])
    )
    ratings_df = load_or_compute(
        "ratings",
        lambda: filter_established_players(
            continued_ratings(games_df, saved_ratings_df), game_counts_df
        ),
    )
    return load_or_compute(
        "report", lambda: hand_quality.full_report(rounds_df, ratings_df)
    )
