"""Incrementally maintained ratings in game order, with support for late-arriving and corrected results.

After each delivery, the ratings equal a full recompute over the latest result of every known game, ordered by game id.
A late game affects only the games after it, so only games from the earliest change onwards are replayed:

- A delivery's *high-water mark* (horizon) is the highest game id known after it. The table stores a rating snapshot at
  every mark, restated with the latest results (``hindsight``). An update starts from the last snapshot before its
  earliest change.
- From there, the *main replay* applies the latest results once and refreshes the later snapshots.
- When several deliveries are ingested together, an earlier one matches the main replay up to its *fork point*, the last
  game before any that a later delivery adds or corrects. Its *branch* replays only the games from there to its
  high-water mark, and all branches run in parallel as separate leagues.

Each update is atomic: ratings and fingerprints are committed to one table in a single step.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tricktally import schemas
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.games.fingerprints import (
    FINGERPRINT_SCHEMA,
    Fingerprint,
    fingerprints_to_df,
    collect_fingerprints,
    compute_fingerprints,
)
from tricktally.games.results import filter_ratable_games
from tricktally.operators.lookup import lookup
from tricktally.rating.ledger import SplitOrderError
from tricktally.rating.replay import Replay
from tricktally.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from tricktally.sources import files
from tricktally.sources.scratch import checkpoint
from tricktally.sources.stored import StoredTable
from tricktally.sources.tables import read_back, save

log = logging.getLogger(__name__)

_STANDING_COLUMNS = {"player_id": TEXT, "elo": DOUBLE, "n_games": LONG}
_STORED_SCHEMA = build_schema(
    {
        "split_no": INT,
        "hindsight": BooleanType(),
        **_STANDING_COLUMNS,
        "fingerprint": FINGERPRINT_SCHEMA,
    }
)


class Standings:
    """Snapshots of player ratings after each delivery, stored under ``path``. ``saved`` is persisted on first use."""

    def __init__(self, spark: SparkSession, path: str, saved: DataFrame):
        self._spark = spark
        saved_path = files.join(path, "saved")
        if not files.is_committed(spark, saved_path):
            save(saved, saved_path)
        self._saved = with_columns(
            read_back(spark, saved_path, schemas.RATINGS), n_games="0L"
        )
        self._table = StoredTable(
            spark,
            files.join(path, "standings"),
            _STORED_SCHEMA,
            _STORED_SCHEMA.names[:2],
            part="split_no",
        )
        self._applied = collect_fingerprints(self._table.read())

    def by_delivery(self) -> DataFrame:
        """Return point-in-time ``elo`` and ``n_games`` per ``split_no``, for players in a result current at the time."""
        return (
            self._table.read()
            .filter("NOT hindsight AND n_games > 0")
            .select("split_no", *_STANDING_COLUMNS)
        )

    def current(self) -> DataFrame:
        """Return ``elo`` and ``n_games`` after the latest delivery, including saved players with no new games."""
        return self._at_horizon(max(self._applied, default=None))

    def update(self, games: DataFrame, splits_at_once: int) -> None:
        """Ingest the first new or changed split of ``games`` and all later splits."""
        fingerprints = collect_fingerprints(compute_fingerprints(games))
        if missing := [
            split_no for split_no in self._applied if split_no not in fingerprints
        ]:
            raise SplitOrderError(
                f"the games of the rated splits {missing} are missing"
            )
        while pending := self._pending(fingerprints):
            self._take_in(games, fingerprints, pending[:splits_at_once])

    def _pending(self, fingerprints: Mapping[int, Fingerprint]) -> list[int]:
        expected = {
            split_no: fingerprints[split_no]
            for split_no in _max_game_id_by_split(fingerprints)
        }
        changed_splits = [
            split_no
            for split_no in fingerprints
            if expected.get(split_no) != self._applied.get(split_no)
        ]
        return [
            split_no
            for split_no in fingerprints
            if changed_splits and split_no >= changed_splits[0]
        ]

    def _take_in(
        self,
        games: DataFrame,
        fingerprints: Mapping[int, Fingerprint],
        splits: list[int],
    ) -> None:
        """Write snapshots for ``splits`` (ascending), replacing all stored snapshots from ``splits[0]`` onwards."""
        known_splits = {
            split_no: fingerprint
            for split_no, fingerprint in fingerprints.items()
            if split_no <= splits[-1]
        }
        stale_splits = {
            split_no: fingerprint
            for split_no, fingerprint in self._applied.items()
            if split_no >= splits[0]
        }
        min_changed_id = _min_game_id(
            [*stale_splits.values(), *map(known_splits.get, splits)]
        )
        high_water_marks = _max_game_id_by_split(known_splits)
        unaffected_splits = [
            split_no
            for split_no, max_id in high_water_marks.items()
            if split_no < splits[0] and max_id < min_changed_id
        ]
        base_split = max(unaffected_splits, default=None)
        marks_to_refresh = {
            split_no: max_id
            for split_no, max_id in high_water_marks.items()
            if split_no not in unaffected_splits
        }
        fork_points = {
            split_no: min(
                high_water_marks[split_no],
                _min_game_id(
                    known_splits[later] for later in splits if later > split_no
                )
                - 1,
            )
            for split_no in splits
            if split_no in high_water_marks
        }

        games_to_replay = games.filter(F.col("split_no") <= splits[-1])
        if base_split is not None:
            games_to_replay = games_to_replay.filter(
                F.col("game_id") > high_water_marks[base_split]
            )
        standings = checkpoint(
            _replay_standings(
                checkpoint(_build_result_versions(games_to_replay)),
                self._at_horizon(base_split),
                marks_to_refresh,
                fork_points,
            )
        )
        upserts = lookup(
            standings, fingerprints_to_df(self._spark, known_splits), "split_no"
        )
        deletes = with_columns(
            fingerprints_to_df(self._spark, stale_splits),
            hindsight="explode(array(false, true))",
        )
        self._table.write(self._table.next_step(), upserts, deletes)
        self._applied = {
            split_no: known_splits[split_no] for split_no in high_water_marks
        }
        log.info(
            "took in splits %s, playing the games after id %s",
            splits,
            high_water_marks.get(base_split, "none"),
        )

    def _at_horizon(self, split_no: int | None) -> DataFrame:
        if split_no is None:
            return self._saved
        split_key = self._spark.range(1).select(F.lit(split_no).alias("split_no"))
        return (
            self._table.rows_of(split_key)
            .filter("hindsight")
            .select(*_STANDING_COLUMNS)
        )


def _max_game_id_by_split(splits: Mapping[int, Fingerprint]) -> dict[int, int]:
    """Return the running maximum game id per split, starting at the first non-empty split."""
    running_max = accumulate(
        (
            fingerprint.last_game if fingerprint.n_rows else -float("inf")
            for fingerprint in splits.values()
        ),
        max,
    )
    return {
        split_no: max_id
        for split_no, max_id in zip(splits, running_max)
        if isinstance(max_id, int)
    }


def _min_game_id(splits: Iterable[Fingerprint]) -> float:
    return min(
        (fingerprint.first_game for fingerprint in splits if fingerprint.n_rows),
        default=float("inf"),
    )


def _build_result_versions(games: DataFrame) -> DataFrame:
    """Return one row per version of a ratable result, valid from split ``arrived_in`` until split ``replaced_in``."""
    results = (
        filter_ratable_games(games)
        .selectExpr("game_id", "split_no AS arrived_in", "winners", "losers", "draw")
        .distinct()
    )
    # If a split has two results for a game, the one that sorts last immediately supersedes the other.
    version_window = Window.partitionBy("game_id").orderBy(
        "arrived_in", "winners", "losers", "draw"
    )
    return with_columns(results, replaced_in=F.lead("arrived_in").over(version_window))


def _replay_standings(
    versions: DataFrame,
    start: DataFrame,
    high_water_marks: Mapping[int, int],
    fork_points: Mapping[int, int],
) -> DataFrame:
    """Compute restated snapshots at ``high_water_marks`` and point-in-time ones for the splits in ``fork_points``."""
    main_history = Replay(
        versions.filter("replaced_in IS NULL"), ["game_id"], start
    ).history()
    intervals = checkpoint(
        _build_validity_intervals(
            main_history,
            start,
            sorted({*high_water_marks.values(), *fork_points.values()}),
        )
    )
    restated, fork_standings = (
        _join_split_cutoffs(
            intervals, cutoffs, "cut >= since AND (cut < until) IS NOT FALSE"
        ).select("split_no", *_STANDING_COLUMNS)
        for cutoffs in (high_water_marks, fork_points)
    )

    branch_condition = "game_id > cut AND arrived_in <= split_no AND (split_no < replaced_in) IS NOT FALSE"
    branch_ratings = Replay(
        _join_split_cutoffs(versions, fork_points, branch_condition),
        ["game_id"],
        fork_standings,
        league=["split_no"],
    ).ratings()
    combined = with_columns(fork_standings, leg="0").union(
        with_columns(branch_ratings.select(*fork_standings.columns), leg="1")
    )
    point_in_time = combined.groupBy("split_no", "player_id").agg(
        *to_aliased_columns(elo="max_by(elo, leg)", n_games="sum(n_games)")
    )
    return with_columns(restated, hindsight="true").union(
        with_columns(point_in_time, hindsight="false")
    )


def _build_validity_intervals(
    history: DataFrame, start: DataFrame, cutoffs: list[int]
) -> DataFrame:
    """Return each player's standings at the ascending game id ``cutoffs``, as rows valid over ``[since, until)``."""
    cutoffs_sql = f"CAST(array({', '.join(map(str, cutoffs))}) AS array<bigint>)"
    initial_state = start.selectExpr(
        "player_id",
        f"get({cutoffs_sql}, 0) AS since",
        "0L AS game_no",
        "elo",
        "n_games",
    )
    next_cutoff = f"filter({cutoffs_sql}, cut -> cut >= game_id)[0]"
    events = initial_state.union(
        history.selectExpr("player_id", next_cutoff, "game_no", "elo_after", "1L")
    )
    totals = events.groupBy("player_id", "since").agg(
        *to_aliased_columns(elo="max_by(elo, game_no)", n_games="sum(n_games)")
    )
    player_window = Window.partitionBy("player_id").orderBy("since")
    return with_columns(
        totals,
        n_games=F.sum("n_games").over(player_window),
        until=F.lead("since").over(player_window),
    )


def _join_split_cutoffs(
    rows: DataFrame, cutoffs: Mapping[int, int], condition: str
) -> DataFrame:
    """Join each row to every ``split_no`` whose game id cutoff (``cut``) satisfies ``condition``."""
    pairs = ", ".join(
        f"({split_no}, {cutoff}L)" for split_no, cutoff in cutoffs.items()
    )
    cutoffs_sql = f"CAST(array({pairs}) AS array<struct<split_no int, cut bigint>>)"
    return rows.selectExpr("*", f"inline({cutoffs_sql})").filter(condition).drop("cut")
