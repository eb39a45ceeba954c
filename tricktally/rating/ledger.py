"""A persistent ratings table that is updated incrementally by split, tracks applied games and supports rollback.

A ``history`` table next to the current ratings holds one row per applied split and player, with the ratings before and
after the split and the split's fingerprint. The fingerprint detects games added or removed since the split was applied,
and the previous rating is enough to roll the split back and rerate it. Fingerprints are additive, so the new games
alone show whether a change is append-only, in which case no rollback is needed.

The history acts as a write-ahead log: a change is committed once it is written there. If the job stops at that point,
the ratings are recovered from the history the next time the ledger is opened.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.games.fingerprints import (
    FINGERPRINT_SCHEMA,
    Fingerprint,
    fingerprints_to_df,
    collect_fingerprints,
    compute_fingerprints,
)
from tricktally.operators.lookup import lookup
from tricktally.rating.replay import Replay
from tricktally.schemas import DOUBLE, INT, LONG, TEXT, build_schema
from tricktally.sources import files
from tricktally.sources.literals import empty
from tricktally.sources.scratch import checkpoint
from tricktally.sources.stored import StoredTable

log = logging.getLogger(__name__)

_RATING_FIELDS = {"player_id": TEXT, "elo": DOUBLE, "n_games": LONG}
_UNDO_FIELDS = {"elo_before": DOUBLE, "games_before": LONG, "inserted": BooleanType()}
_HISTORY_SCHEMA = build_schema(
    {
        "split_no": INT,
        **_RATING_FIELDS,
        **_UNDO_FIELDS,
        "fingerprint": FINGERPRINT_SCHEMA,
    }
)


class SplitOrderError(ValueError):
    """Raised when the delivered games cannot be applied without rolling back a closed split."""


class RatingLedger:
    """Ratings table stored at ``path`` and initialised from ``saved``.

    The latest applied split stays *open*. Games after its last rated game are appended with ``extend``; other new games
    cause it to be rolled back and rerated. Any other change to applied splits alters ratings that downstream consumers
    may rely on, and is rejected unless ``rerate`` is set.
    """

    def __init__(
        self, spark: SparkSession, path: str, saved: DataFrame, rerate: bool = False
    ):
        self._spark, self._rerate = spark, rerate
        self.table = StoredTable(
            spark, path, build_schema(_RATING_FIELDS), key=["player_id"]
        )
        self.history = StoredTable(
            spark,
            files.join(path, "history"),
            _HISTORY_SCHEMA,
            key=["split_no"],
            part="split_no",
        )
        self.applied = collect_fingerprints(self.history.read())
        if not self.table.steps():
            self.table.write(0, with_columns(saved, n_games="0L"))
        if (step := self.table.next_step()) in self.history.steps():
            self._follow_history(
                step, collect_fingerprints(self.history.read(before=step))
            )

    def check_arrival(self, split_no: int) -> None:
        """Raise ``SplitOrderError`` if this split no longer accepts new games."""
        if not self._rerate and split_no < (
            latest_split := max(self.applied, default=split_no)
        ):
            raise SplitOrderError(
                f"games of split {split_no} arrived after split {latest_split} was rated; use rerate to rate again from there"
            )

    def grown_split(
        self, delivered: Mapping[int, Fingerprint]
    ) -> dict[int, Fingerprint]:
        """Return the delivered open split if its row count and max game ID increased and no earlier split changed."""
        first_changed = self._first_differing(delivered)
        if first_changed is None or first_changed != max(self.applied, default=None):
            return {}
        applied_fp = self.applied[first_changed]
        delivered_fp = delivered[first_changed]
        return (
            {first_changed: delivered_fp}
            if delivered_fp.n_rows > applied_fp.n_rows
            and delivered_fp.last_game > applied_fp.last_game
            else {}
        )

    def extend(
        self, games: DataFrame, extended_split: Mapping[int, Fingerprint]
    ) -> None:
        """Apply only the games after the last rated game of ``extended_split``, if the change is append-only.

        Otherwise this is a no-op, and ``make_way`` will roll the split back.
        """
        ((split_no, delivered_fp),) = extended_split.items()
        applied_fp = self.applied[split_no]
        new_games = games.filter(
            (F.col("split_no") == split_no) & (F.col("game_id") > applied_fp.last_game)
        )
        if (
            applied_fp.followed_by(
                collect_fingerprints(compute_fingerprints(new_games))[split_no]
            )
            != delivered_fp
        ):
            return
        new_rows = self._standings(new_games)
        fingerprint_df = fingerprints_to_df(self._spark, extended_split)
        all_rows = (
            self.history.rows_of(fingerprint_df.select("split_no"))
            .select(*new_rows.columns)
            .union(new_rows)
        )
        merged_rows = all_rows.groupBy("split_no", "player_id").agg(
            *to_aliased_columns(
                elo="max_by(elo, n_games)",
                n_games="max(n_games)",
                elo_before="min_by(elo_before, games_before)",
                games_before="min(games_before)",
                inserted="bool_or(inserted)",
            )
        )
        self._record(
            self.applied | extended_split,
            lookup(merged_rows, fingerprint_df, "split_no"),
        )
        log.info(
            "extended split %d by %d games",
            split_no,
            delivered_fp.n_rows - applied_fp.n_rows,
        )

    def make_way(self, delivered: Mapping[int, Fingerprint]) -> dict[int, Fingerprint]:
        """Roll back applied splits starting at the first changed one in ``delivered``, and return the splits to apply.

        An applied split that is missing from the delivery is left unchanged, so no earlier split can be rerated.
        """
        first_changed = self._first_differing(delivered)
        if first_changed is None:
            return {}
        if (
            first_changed in self.applied
            and delivered[first_changed].n_rows <= self.applied[first_changed].n_rows
            and not self._rerate
        ):
            raise SplitOrderError(
                f"rated games of split {first_changed} have changed or gone; use rerate to rate it again"
            )
        self.check_arrival(first_changed)

        rollback_splits = {
            split_no: fp
            for split_no, fp in self.applied.items()
            if split_no >= first_changed
        }
        if missing := [
            split_no for split_no in rollback_splits if split_no not in delivered
        ]:
            raise SplitOrderError(
                f"rating again from split {first_changed} needs the games of splits {missing}"
            )
        if rollback_splits:
            log.warning(
                "split %d has changed; taking back splits %s",
                first_changed,
                list(rollback_splits),
            )
            retained_splits = {
                split_no: fp
                for split_no, fp in self.applied.items()
                if split_no < first_changed
            }
            self._record(
                retained_splits,
                empty(self._spark, _HISTORY_SCHEMA),
                fingerprints_to_df(self._spark, rollback_splits),
            )
        return {
            split_no: fp
            for split_no, fp in sorted(delivered.items())
            if split_no >= first_changed and fp.n_rows
        }

    def advance(
        self,
        games: DataFrame,
        splits: Mapping[int, Fingerprint],
        step_per_split: bool = True,
    ) -> None:
        """Apply the given ``splits`` of ``games`` in a single replay. They must come after all applied splits."""
        new_rows = self._standings(games.filter(F.col("split_no").isin(*splits)))
        standings = lookup(
            new_rows, fingerprints_to_df(self._spark, splits), "split_no"
        )
        for batch in (
            [{split_no: splits[split_no]} for split_no in sorted(splits)]
            if step_per_split
            else [splits]
        ):
            self._record(
                self.applied | batch, standings.filter(F.col("split_no").isin(*batch))
            )
            log.info("applied splits %s", list(batch))

    def _first_differing(self, delivered: Mapping[int, Fingerprint]) -> int | None:
        """Return the first new or changed split, if any, ignoring unapplied splits with no ratable games."""
        non_empty_splits = {
            split_no: fp for split_no, fp in delivered.items() if fp.n_rows
        }
        return min(
            (
                split_no
                for split_no in delivered
                if non_empty_splits.get(split_no) != self.applied.get(split_no)
            ),
            default=None,
        )

    def _standings(self, games: DataFrame) -> DataFrame:
        """Build history rows, without the fingerprint column, for games that come after all rated games."""
        current_ratings = checkpoint(self.table.read())
        history = Replay(games, saved=current_ratings).history()
        split_ratings = history.groupBy("split_no", "player_id").agg(
            *to_aliased_columns(
                elo="max_by(elo_after, game_no)",
                n_games="max(game_no)",
                elo_before="min_by(elo_before, game_no)",
                games_before="min(game_no) - 1",
            )
        )
        standings = with_columns(
            split_ratings.join(
                current_ratings.selectExpr("player_id", "n_games AS known_games"),
                "player_id",
                "left",
            ),
            n_games="n_games + coalesce(known_games, 0)",
            games_before="games_before + coalesce(known_games, 0)",
            inserted="games_before = 0 AND known_games IS NULL",
        )
        return checkpoint(standings.drop("known_games"))

    def _record(
        self,
        applied: dict[int, Fingerprint],
        rows: DataFrame,
        removed: DataFrame | None = None,
    ) -> None:
        step = self.table.next_step()
        before = self.applied
        self.history.write(step, rows, removed)
        self.applied = applied
        self._follow_history(step, before)

    def _follow_history(self, step: int, before: Mapping[int, Fingerprint]) -> None:
        """Sync the ratings table with a history step, which either applied splits or rolled them back."""
        rollback_splits = {
            split_no: fp
            for split_no, fp in before.items()
            if split_no not in self.applied
        }
        if not rollback_splits:
            latest_exprs = to_aliased_columns(
                elo="max_by(elo, split_no)", n_games="max(n_games)"
            )
            self.table.write(
                step, self.history.written(step).groupBy("player_id").agg(*latest_exprs)
            )
            return
        rows = self.history.rows_of(
            fingerprints_to_df(self._spark, rollback_splits).select("split_no"),
            before=step,
        )
        earliest_exprs = to_aliased_columns(
            undo="min_by(struct(elo_before AS elo, games_before AS n_games, inserted), split_no)"
        )
        restored = (
            rows.groupBy("player_id").agg(*earliest_exprs).select("player_id", "undo.*")
        )
        self.table.write(
            step, restored.filter("NOT inserted"), restored.filter("inserted")
        )
