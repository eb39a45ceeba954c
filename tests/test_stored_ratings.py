"""Test stored ratings with partial, late and corrected deliveries. All games are synthetic."""

from __future__ import annotations

import os
from contextlib import contextmanager
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.made_up import make_game_row
from tests.support.plain_elo import ReferenceElo
from tests.support.tables import (
    assert_same_rows,
    make_df,
    read_rows,
    settings,
    write_table,
)
from tricktally.games.fingerprints import (
    collect_fingerprints,
    merge_fingerprints,
    compute_fingerprints,
)
from tricktally.plans.ratings import rerate_late_games, resume_ratings
from tricktally.rating import ledger, queries, standings
from tricktally.rating.ledger import SplitOrderError
from tricktally.rating.replay import Replay
from tricktally.settings import ELO_SWEEP_GAMES
from tricktally.sources.stored import StoredTable
from tricktally.sources.tables import read_dataset
from tricktally.streaming.feeds import Pace
from tricktally.streaming.games import keep_ratings

SAVED_RATINGS = [
    {"player_id": "p0", "elo": 1700.0},
    {"player_id": "idle", "elo": 1400.0},
]


def make_games(split_no: int, game_ids: range) -> list[dict]:
    """Generate games that each have three recurring players and one new player."""
    rng = Random(f"{split_no} {game_ids}")
    lineups = (
        rng.sample([f"p{n}" for n in range(6)], 3) + [f"new{split_no}-{game_id}"]
        for game_id in game_ids
    )
    return [
        make_game_row(n, names[:2], names[2:], int(rng.random() < 0.2), split_no)
        for n, names in zip(game_ids, lineups)
    ]


class RatingJobFixture:
    """Manage the input files and paths of a rating job under test."""

    def __init__(self, root):
        self._root, self._files = root, {}
        self.paths = (
            str(root / "in"),
            str(root / "out"),
            write_table(root / "saved.parquet", "ratings", SAVED_RATINGS),
        )

    def deliver(self, **files: list[dict]) -> None:
        for name, rows in files.items():
            self._files[name] = rows
            os.utime(
                write_table(self._root / "in" / f"{name}.parquet", "games", rows),
                (0, len(self._files)),
            )

    @property
    def games(self) -> list[dict]:
        return [game for rows in self._files.values() for game in rows]


@pytest.fixture
def folder(tmp_path) -> RatingJobFixture:
    return RatingJobFixture(tmp_path)


@contextmanager
def dying_after_write_to(monkeypatch, name: str):
    def write_then_fail(table, *args, original_write=StoredTable.write):
        original_write(table, *args)
        if table.path.endswith(name):
            raise RuntimeError("died after a write")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="died after a write"
    ):
        patch.setattr(StoredTable, "write", write_then_fail)
        yield


def reference_chronological_ratings(
    games: list[dict], saved_ratings: list[dict]
) -> list[dict]:
    """Recompute ratings from scratch after each split, using the latest valid result of each game."""
    rows, latest_games = [], {}
    for split_no in sorted({game["split_no"] for game in games}):
        latest_games |= {
            g["game_id"]: g
            for g in games
            if g["split_no"] == split_no and g["winners"] and g["losers"]
        }
        ratings = ReferenceElo(
            list(latest_games.values()), saved_ratings, order=["game_id"]
        ).ratings()
        rows += [{"split_no": split_no, **row} for row in ratings if row["n_games"]]
    return rows


def test_fingerprint_depends_only_on_game_results(spark):
    first = make_game_row(1, ["ann", "bob"], ["cat"])
    second = make_game_row(2, ["cat"], ["dan"])
    same = [
        [first, second],
        [
            second,
            {**first, "winners": ["bob", "ann"], "played_at": None},
            make_game_row(3, [], None),
        ],
    ]
    changes = (
        {"draw": 1},
        {"winners": ["ann"], "losers": ["bob", "cat"]},
        {"losers": ["Cat"]},
    )
    different = [
        [first] * 3 + [second],
        *([{**first, **change}, second] for change in changes),
    ]
    games_df = make_df(
        spark,
        "games",
        [
            {**row, "split_no": n}
            for n, rows in enumerate(same + different)
            for row in rows
        ],
    )
    fingerprints = collect_fingerprints(compute_fingerprints(games_df))
    assert fingerprints[0] == fingerprints[1] and len(
        set(fingerprints.values())
    ) == 1 + len(different)
    partial_dfs = (
        compute_fingerprints(games_df.filter(f"game_id % 2 = {remainder}"))
        for remainder in (0, 1)
    )
    assert (
        collect_fingerprints(
            merge_fingerprints(next(partial_dfs).union(next(partial_dfs)))
        )
        == fingerprints
    )


def test_games_inserted_into_latest_split_are_rated_in_order(
    spark, folder, monkeypatch
):
    folder.deliver(a=make_games(1, range(10)), b=make_games(2, range(10, 30, 2)))
    resume_ratings(spark, *folder.paths)
    folder.deliver(c=make_games(2, range(11, 30, 2)))
    with dying_after_write_to(monkeypatch, "history"):
        resume_ratings(spark, *folder.paths)
    second_split_df = resume_ratings(spark, *folder.paths).filter("split_no = 2")

    reference = ReferenceElo(folder.games, SAVED_RATINGS)
    assert_same_rows(read_dataset(spark, folder.paths[1]), reference.ratings())
    names = {row["player_id"] for row in reference.history if row["split_no"] == 2}
    expected = [
        {
            "player_id": name,
            "elo": reference.elo[name],
            "inserted": name.startswith("new"),
        }
        for name in names
    ]
    assert_same_rows(second_split_df.drop("split_no"), expected)


@pytest.fixture
def played_games(monkeypatch) -> list[int]:
    """Record the number of games in each replay that the ledger starts."""

    def replay_spy(games_df, **kwargs):
        game_counts.append(games_df.count())
        return Replay(games_df, **kwargs)

    game_counts = []
    monkeypatch.setattr(ledger, "Replay", replay_spy)
    return game_counts


def test_appending_to_split_replays_only_new_games(
    spark, folder, monkeypatch, played_games
):
    folder.deliver(a=make_games(1, range(10)), b=make_games(2, range(10, 30)))
    resume_ratings(spark, *folder.paths)
    folder.deliver(
        c=[
            *make_games(2, range(30, 33)),
            make_game_row(33, ["new2-10"], ["idle"], split_no=2),
        ]
    )
    with dying_after_write_to(monkeypatch, "history"):
        resume_ratings(spark, *folder.paths)
    second_split_df = resume_ratings(spark, *folder.paths).filter("split_no = 2")
    assert played_games == [30, 4]

    reference = ReferenceElo(folder.games, SAVED_RATINGS)
    assert_same_rows(read_dataset(spark, folder.paths[1]), reference.ratings())
    names = {row["player_id"] for row in reference.history if row["split_no"] == 2}
    expected = [
        {
            "player_id": name,
            "elo": reference.elo[name],
            "inserted": name.startswith("new"),
        }
        for name in names
    ]
    assert_same_rows(second_split_df.drop("split_no"), expected)


def test_stream_replays_entire_extended_split_after_out_of_order_game(
    spark, folder, played_games
):
    for name, game_ids in {
        "a": range(0, 20, 2),
        "b": range(20, 23),
        "c": range(5, 26, 20),
    }.items():
        folder.deliver(**{name: make_games(1, game_ids)})
        assert_same_rows(
            keep_ratings(spark, *folder.paths),
            ReferenceElo(folder.games, SAVED_RATINGS).ratings(),
        )
    assert played_games == [10, 3, 15]


def test_closed_splits_are_rerated_only_on_request(spark, folder, tmp_path):
    folder.deliver(a=make_games(1, range(10)), b=make_games(3, range(10, 20)))
    resume_ratings(spark, *folder.paths)
    folder.deliver(b=make_games(3, range(10, 15)))
    with pytest.raises(SplitOrderError, match="split 3 have changed or gone"):
        resume_ratings(spark, *folder.paths)
    folder.deliver(c=make_games(1, range(20, 25)))
    with pytest.raises(SplitOrderError, match="split 1 arrived after split 3"):
        resume_ratings(spark, *folder.paths)

    resume_ratings(spark, *folder.paths, rerate=True)
    assert_same_rows(
        read_dataset(spark, folder.paths[1]),
        ReferenceElo(folder.games, SAVED_RATINGS).ratings(),
    )
    single_split_path = write_table(
        tmp_path / "lone.parquet", "games", make_games(2, range(5))
    )
    with pytest.raises(SplitOrderError, match=r"needs the games of splits \[3\]"):
        resume_ratings(spark, single_split_path, folder.paths[1], rerate=True)


def test_batch_limit_keeps_splits_intact_across_restarts(spark, folder, monkeypatch):
    def run_stream():
        return keep_ratings(spark, *folder.paths, pace=Pace(files_per_batch=1))

    folder.deliver(a=make_games(1, range(0, 30, 3)), b=make_games(1, range(1, 30, 3)))
    assert_same_rows(run_stream(), ReferenceElo(folder.games, SAVED_RATINGS).ratings())
    # The last file of the first split arrives between those of the second.
    folder.deliver(d=make_games(2, range(30, 60, 3)), c=make_games(1, range(2, 30, 3)))
    folder.deliver(e=make_games(2, range(31, 60, 3)), f=make_games(2, range(32, 60, 3)))
    for table in ("games", "history"):
        with dying_after_write_to(monkeypatch, table):
            run_stream()
    assert_same_rows(run_stream(), ReferenceElo(folder.games, SAVED_RATINGS).ratings())


def test_stream_rejects_late_split_then_resumes_with_rerate(spark, folder):
    folder.deliver(a=make_games(2, range(10)))
    keep_ratings(spark, *folder.paths)
    folder.deliver(b=make_games(1, range(10, 20)))
    with pytest.raises(StreamingQueryException, match="split 1 arrived after split 2"):
        keep_ratings(spark, *folder.paths)
    assert_same_rows(
        keep_ratings(spark, *folder.paths, rerate=True),
        ReferenceElo(folder.games, SAVED_RATINGS).ratings(),
    )


def test_late_games_take_their_place_in_the_order_of_play(spark, data_dir):
    expected = reference_chronological_ratings(
        read_rows(data_dir, "games"), read_rows(data_dir, "ratings")
    )
    assert_same_rows(queries.rerate_late_games(spark, data_dir), expected)


def test_correction_replays_only_games_after_preceding_horizon(
    spark, folder, monkeypatch
):
    def replay_spy(games_df, *args, **kwargs):
        replayed_ids.extend(row.game_id for row in games_df.collect())
        return Replay(games_df, *args, **kwargs)

    folder.deliver(
        a=make_games(1, range(10)),
        b=make_games(2, range(10, 20)),
        c=make_games(3, range(20, 30)),
    )
    rerate_late_games(spark, *folder.paths)
    folder.deliver(
        d=make_games(4, range(25, 35)), e=[make_game_row(3, ["p1"], [], split_no=5)]
    )
    replayed_ids = []
    monkeypatch.setattr(standings, "Replay", replay_spy)
    expected = reference_chronological_ratings(folder.games, SAVED_RATINGS)
    for _ in range(2):
        assert_same_rows(rerate_late_games(spark, *folder.paths), expected)
    assert sorted(replayed_ids) == list(range(20, 35))
    latest_ratings_df = read_dataset(spark, f"{folder.paths[1]}/ratings").selectExpr(
        "5 AS split_no", "*"
    )
    idle_player_row = {"split_no": 5, **SAVED_RATINGS[1], "n_games": 0}
    assert_same_rows(
        latest_ratings_df,
        [idle_player_row, *(row for row in expected if row["split_no"] == 5)],
    )


def test_standings_reflect_modified_split_after_crash_recovery(
    spark, folder, monkeypatch
):
    folder.deliver(
        none=[make_game_row(1, None, None, split_no=0)],
        a=make_games(1, range(0, 20, 2)),
    )
    folder.deliver(
        b=make_games(2, range(20, 30)),
        fix=make_games(2, range(4, 5)),
        c=make_games(3, range(30, 40)),
    )
    rerate_late_games(spark, *folder.paths)
    # Overwrite the correction of an early game with later games in the same split.
    folder.deliver(fix=make_games(2, range(40, 43)))
    with dying_after_write_to(monkeypatch, "standings"):
        rerate_late_games(spark, *folder.paths, splits_at_once=1)
    assert_same_rows(
        rerate_late_games(spark, *folder.paths),
        reference_chronological_ratings(folder.games, SAVED_RATINGS),
    )


def test_late_games_are_rated_chronologically_in_relay_mode(spark, odd_dir):
    with settings(spark, {ELO_SWEEP_GAMES.key: "0"}):
        test_late_games_take_their_place_in_the_order_of_play(spark, odd_dir)


def test_stream_rates_games_in_small_batches(spark, folder, relayed_in_batches):
    folder.deliver(a=make_games(1, range(50)), b=make_games(2, range(50, 100)))
    assert_same_rows(
        keep_ratings(spark, *folder.paths),
        ReferenceElo(folder.games, SAVED_RATINGS).ratings(),
    )
