"""Command-line interface. Each job is a subcommand with options derived from its function signature."""

from __future__ import annotations

import argparse
import inspect
import logging
import posixpath
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tricktally.ingest.verdicts import Ingested
from tricktally.plans import archive, games, ingest, ratings, reports
from tricktally.rating.ledger import SplitOrderError
from tricktally.schemas import SchemaError
from tricktally.session import build_session
from tricktally.sources.tables import save
from tricktally.streaming import games as game_streams
from tricktally.streaming import logs as log_streams
from tricktally.streaming import rounds as round_streams
from tricktally.streaming.feeds import Pace

QUERY_PACKAGES = "ingest archive games rating reports play players estimates learning streaming".split()


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries that run on a data directory, keyed by name."""
    modules = [
        import_module(f"tricktally.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    }


def run_query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run one named query on a folder of the standard tables."""
    return discover_queries()[name](spark, data)


JOBS = {
    "list-logs": ingest.list_logs,
    "pack-logs": ingest.pack_logs,
    "ingest-rounds": ingest.ingest_rounds,
    "ingest-turns": ingest.ingest_turns,
    "ingest-bundles": ingest.ingest_bundles,
    "rebuild-legacy-archive": ingest.rebuild_legacy_archive,
    "quarantine-logs": ingest.quarantine_logs,
    "validate-rounds": archive.validate_rounds,
    "migrate-rounds": archive.migrate_rounds,
    "migrate-turns": archive.migrate_turns,
    "migrate-games": games.migrate_games,
    "export-csv": archive.export_csv,
    "merge-reruns": archive.merge_reruns,
    "game-outcomes": games.write_outcomes,
    "games-played": games.write_games_played,
    "combine-splits": games.combine_splits,
    "refresh-outcomes": games.refresh_outcomes,
    "publish-ratings": ratings.publish_ratings,
    "rate-outcomes": ratings.rate_outcomes,
    "rate-archive": ratings.rate_archive,
    "resume-ratings": ratings.resume_ratings,
    "rerate-late-games": ratings.rerate_late_games,
    "full-report": reports.full_report,
    "special-cards-report": reports.special_cards_report,
    "top-cards-report": reports.top_cards_report,
    "given-ranks-report": reports.given_ranks_report,
    "study-archive": reports.study_archive,
    "logs-to-report": reports.logs_to_report,
    "keep-rounds": log_streams.keep_rounds,
    "keep-turns": log_streams.keep_turns,
    "keep-outcomes": round_streams.keep_outcomes,
    "keep-call-rates": round_streams.keep_call_rates,
    "keep-seat-activity": round_streams.keep_seat_activity,
    "keep-ratings": game_streams.keep_ratings,
    "keep-latest-games": game_streams.keep_latest_games,
    "keep-daily-activity": game_streams.keep_daily_activity,
    "keep-sessions": game_streams.keep_sessions,
    "query": run_query,
}

# Maps a job parameter's type annotation to argparse settings; all other parameters are parsed as strings.
_ARGPARSE_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "bool": {"action": argparse.BooleanOptionalAction},
    "Sequence[str]": {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per entry in ``JOBS``."""
    parser = argparse.ArgumentParser(
        prog="tricktally", description="Card game logs to tables, ratings and reports."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--show",
            type=int,
            default=100,
            metavar="N",
            help="result rows to print (default 100)",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="also store the whole result here as plain Parquet",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print the first rows of its result."""
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    if overwritten_inputs := _find_overwritten_inputs(options):
        parser.error(f"{', '.join(overwritten_inputs)} is both read and written")
    job = options.pop("job")
    rows_to_show = options.pop("show")
    save_path = options.pop("save")
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tricktally").setLevel(logging.INFO)
    try:
        result = JOBS[job](build_session(f"tricktally {job}"), **options)
    except (AnalysisException, FileNotFoundError, SchemaError, SplitOrderError) as exc:
        raise SystemExit(f"tricktally {job}: {exc}") from None
    result_df = result.rows if isinstance(result, Ingested) else result
    if save_path:
        result_df = save(result_df, save_path)
    if rows_to_show:
        result_df.orderBy(*result_df.columns).show(rows_to_show, truncate=40)


def _find_overwritten_inputs(options: dict) -> set[str]:
    """Return paths used as both input and output. Spark clears outputs before reading, so their data would be lost."""
    output_paths, input_paths = set(), set()
    for name, value in options.items():
        if name not in ("job", "name"):
            paths = (
                item
                for item in (value if isinstance(value, list) else [value])
                if isinstance(item, str)
            )
            (output_paths if name in ("output", "save") else input_paths).update(
                map(posixpath.normpath, paths)
            )
    return output_paths & input_paths


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.name == "pace":
        parser.add_argument(
            "--files-per-batch", type=int, help="most files in one batch (default: all)"
        )
        parser.add_argument(
            "--interval",
            help="keep running and look for files this often, e.g. '10 minutes'",
        )
    elif parameter.name == "name":
        parser.add_argument(
            "name",
            choices=sorted(discover_queries()),
            metavar="NAME",
            help="one of: %(choices)s",
        )
    else:
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=None if required else parameter.default,
            **_ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {}),
        )
