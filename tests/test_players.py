"""Test player pools and collusion detection. All cheating accounts are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from tests.support.made_up import make_game_row, make_round_rows
from tests.support.tables import (
    assert_same_rows,
    make_df,
    read_rows,
    collect_dicts,
    settings,
)
from tricktally.players import queries
from tricktally.players.collusion import (
    SUSPECT_Q_VALUE,
    WATCH_Q_VALUE,
    collusion_suspects,
    opponent_evidence,
)
from tricktally.rating.saved import rated_games
from tricktally.settings import TASK_ROWS


def test_pools_match_set_union_reference(spark, data_dir):
    pools = []
    for game in read_rows(data_dir, "games"):
        players = {*(game["winners"] or []), *(game["losers"] or [])}
        pools = [pool for pool in pools if not pool & players] + [
            players.union(*(pool for pool in pools if pool & players))
        ]
    expected = [
        {"player_id": player, "pool_id": min(pool), "pool_size": len(pool)}
        for pool in pools
        for player in pool
    ]
    assert_same_rows(queries.player_pools(spark, data_dir), expected)


def test_flags_injected_collusion_rings_but_not_weak_or_careless_players(spark):
    rng = Random(2)
    honest_players = [f"player{i}" for i in range(20)]
    games, rounds = [], []

    def simulate_game(
        players: list[str], p_team_0_win: float, p_give_dragon_left: float = 0.01
    ) -> None:
        teams = [players[0::2], players[1::2]][
            :: 1 if rng.random() < p_team_0_win else -1
        ]
        games.append(make_game_row(len(games), *teams))
        seats = make_round_rows(len(games), players=players)
        rounds.extend(
            [
                (
                    {**seats[0], "deal_left": "Dr"}
                    if rng.random() < p_give_dragon_left
                    else seats[0]
                ),
                *seats[1:],
            ]
        )

    for _ in range(1500):
        simulate_game(
            rng.sample([*honest_players, "mule", "mule2", "boss", "giver", "taker"], 4),
            0.5,
        )
    for _ in range(300):
        simulate_game(["weak", *rng.sample(honest_players, 3)], 0.1)
        simulate_game(
            ["careless", *rng.sample(honest_players, 3)], 0.5, p_give_dragon_left=0.5
        )
    for _ in range(80):
        simulate_game(["mule", "boss", *rng.sample(honest_players, 2)], 0.0)
        simulate_game(["mule2", "boss", *rng.sample(honest_players, 2)], 0.0)
        simulate_game(
            ["giver", "taker", *rng.sample(honest_players, 2)],
            0.5,
            p_give_dragon_left=0.5,
        )

    suspects = collusion_suspects(
        make_df(spark, "rounds", rounds),
        make_df(spark, "games", games),
        make_df(spark, "ratings", []),
    )
    assert sorted(
        tuple(row)[:4] for row in suspects.collect() if row.level == "suspect"
    ) == [
        ("boss", 3, "mule", "boss"),
        ("boss", 3, "mule2", "boss"),
        ("giver", 2, "giver", "taker"),
    ]


def test_large_honest_population_has_no_suspects(spark):
    rng = Random(3)
    groups = (
        [f"player{group_id}-{member}" for member in range(4)]
        for group_id in range(4_000)
    )
    lineups = (rng.sample(group, 4) for group in groups for _ in range(40))
    games = make_df(
        spark,
        "games",
        [
            make_game_row(game_id, lineup[:2], lineup[2:])
            for game_id, lineup in enumerate(lineups)
        ],
    )
    inputs = make_df(spark, "rounds", []), games, make_df(spark, "ratings", [])
    assert opponent_evidence(*inputs).filter("p_value <= 0.05").count() > 10
    assert collusion_suspects(*inputs).isEmpty()


def test_suspect_invariants_hold_on_any_input(spark, input_dir):
    for row in queries.collusion_suspects(spark, input_dir).collect():
        assert row.p_value <= row.q_value <= WATCH_Q_VALUE
        assert (
            (row.level == "suspect")
            == (row.q_value <= SUSPECT_Q_VALUE)
            == ((row.ring_size or 0) > 1)
        )


def test_game_and_pair_aggregations_have_bounded_partition_size(spark):
    games = make_df(
        spark,
        "games",
        [make_game_row(n, [f"a{n}", f"b{n}"], [f"c{n}", "bot"]) for n in range(500)],
    )
    rounds = make_df(spark, "rounds", make_round_rows())
    ratings = make_df(spark, "ratings", [{"player_id": "bot", "elo": 1e3}])
    with settings(spark, {TASK_ROWS.key: "100"}):
        evidence = opponent_evidence(rounds, games, ratings)
        for df in (evidence, rated_games(games, ratings)):
            assert (
                max(n for _, n in df.groupBy(F.spark_partition_id()).count().collect())
                <= 150
            )
    assert_same_rows(evidence, collect_dicts(opponent_evidence(rounds, games, ratings)))
