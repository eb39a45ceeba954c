"""Test that task retries, such as after an executor loss, do not change results."""

from __future__ import annotations

import pytest

from tests.support.tables import assert_same_rows, dying_once, collect_dicts
from tricktally.estimates.resampling import (
    bootstrap_call_success,
    sample_hands_by_stratum,
)
from tricktally.players.pools import player_pools
from tricktally.rating.elo import elo_history
from tricktally.rating.saved import elo_expected, leaderboard
from tricktally.sources.tables import load


@pytest.mark.parametrize(
    ("analysis", "tables"),
    [
        (elo_history, ["games"]),
        (player_pools, ["games"]),
        (elo_expected, ["games", "ratings"]),
        (leaderboard, ["ratings", "player_games"]),
        (sample_hands_by_stratum, ["rounds", "ratings"]),
        (bootstrap_call_success, ["rounds", "ratings"]),
    ],
)
def test_task_retries_do_not_change_results(
    spark, odd_dir, as_if_large, analysis, tables
):
    inputs = [load(spark, odd_dir, name) for name in tables]
    assert_same_rows(
        analysis(*map(dying_once, inputs)), collect_dicts(analysis(*inputs))
    )
