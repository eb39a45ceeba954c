"""Test that the models beat simple baselines on holdout games and are free of target leakage."""

from __future__ import annotations

from collections import Counter
from statistics import fmean

import numpy as np
import pandas as pd
import pytest

from tests.support.made_up import make_seat_row
from tests.support.tables import (
    assert_same_rows,
    read_rows_by_key,
    make_df,
    collect_dicts,
)
from tricktally.functions.cards import DECK, SPECIAL_CARDS, TOP6
from tricktally.functions.expressions import with_columns
from tricktally.learning import behaviour, queries, winning
from tricktally.learning.classifier import HOLDOUT_FILTER
from tricktally.learning.styles import STYLE_FEATURES, learn_player_styles
from tricktally.schemas import SEAT_KEY, TURN_KEY
from tricktally.sources.tables import load


def auc(labels: list[int], scores: list[float]) -> float:
    ranks = pd.Series(scores).rank()
    n_pos = sum(labels)
    return (ranks[np.array(labels) == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def train_test_split_hands(data_dir: str) -> tuple[list[dict], dict[tuple, dict]]:
    """Split the rounds table into a list of training rows and a dict of holdout rows by seat key."""
    hands = read_rows_by_key(data_dir, "rounds", SEAT_KEY)
    return [row for key, row in hands.items() if key[0] % 5], {
        key: row for key, row in hands.items() if not key[0] % 5
    }


def test_grand_call_advice(spark, input_dir, sample_dir):
    training, holdout = train_test_split_hands(input_dir)
    rows = queries.learn_grand_call_advice(spark, input_dir).collect()
    assert sorted((row[:3], row.won) for row in rows) == sorted(
        (key, row["out_pos"] == 1) for key, row in holdout.items()
    )
    assert all(0 <= row.p_win <= 1 for row in rows)
    if input_dir == sample_dir:
        labels = [row.won for row in rows]
        probs = [row.p_win for row in rows]
        assert auc(labels, probs) > auc(
            labels, [len(set(holdout[row[:3]]["gr_cards"]) & set(TOP6)) for row in rows]
        )
        assert fmean(probs) == pytest.approx(
            fmean(row["out_pos"] == 1 for row in training), abs=0.02
        )


def test_call_behaviour(spark, data_dir, sample_dir):
    training, holdout = train_test_split_hands(data_dir)
    rows = queries.learn_call_behaviour(spark, data_dir).collect()
    expected = [
        (key, row["tichu"]) for key, row in holdout.items() if not row["gr_tichu"]
    ]
    assert sorted((row[:3], row.called) for row in rows) == sorted(expected)
    assert all(0 <= row.p_call <= 1 for row in rows)
    if data_dir == sample_dir:
        labels = [row.called for row in rows]
        probs = [row.p_call for row in rows]
        top_card_counts = [
            len(set(holdout[row[:3]]["start_cards"]) & set(TOP6)) for row in rows
        ]
        assert auc(labels, probs) > auc(labels, top_card_counts) + 0.02
        assert fmean(probs) == pytest.approx(
            fmean(row["tichu"] for row in training if not row["gr_tichu"]), abs=0.02
        )


def test_partner_give(spark, data_dir, sample_dir):
    training, holdout = train_test_split_hands(data_dir)
    rows = queries.learn_partner_give(spark, data_dir).collect()
    assert sorted((row[:3], row.actual_card) for row in rows) == sorted(
        (k, row["deal_middle"]) for k, row in holdout.items()
    )
    dealt = {key: row["gr_cards"] + row["extra_cards"] for key, row in holdout.items()}
    assert all(row.predicted_card in (dealt[row[:3]] or [None]) for row in rows)
    if data_dir == sample_dir:
        give_counts = Counter(row["deal_middle"] for row in training)
        baseline = fmean(
            min(dealt[row[:3]], key=lambda card: (-give_counts[card], card))
            == row.actual_card
            for row in rows
        )
        assert fmean(row.predicted_card == row.actual_card for row in rows) > baseline


def test_midgame_winner(spark, data_dir, sample_dir):
    hands = read_rows_by_key(data_dir, "rounds", SEAT_KEY)
    turns = read_rows_by_key(data_dir, "turns", TURN_KEY)
    hands_by_turn = {
        key: hands.get((*key[:2], turn["seat"]))
        for key, turn in turns.items()
        if not key[0] % 5
    }
    rows = queries.learn_midgame_winner(spark, data_dir).collect()
    assert sorted((row[:3], row.won) for row in rows) == sorted(
        (k, hand["out_pos"] == 1) for k, hand in hands_by_turn.items() if hand
    )
    assert all(0 <= row.p_win <= 1 for row in rows)
    if data_dir == sample_dir:
        labels = [row.won for row in rows]
        assert (
            auc(labels, [row.p_win for row in rows])
            > auc(labels, [-len(turns[row[:3]]["cards"]) for row in rows]) + 0.1
        )


def test_holdout_labels_do_not_leak_into_models(spark, odd_dir):
    rounds, ratings, turns = (
        load(spark, odd_dir, name) for name in ("rounds", "ratings", "turns")
    )
    label_exprs = {
        "tichu": "1 - tichu",
        "out_pos": "float(5 - out_pos)",
        "score": "0",
        "deal_middle": "deal_left",
    }
    perturbed = with_columns(
        rounds,
        **{
            name: f"if({HOLDOUT_FILTER}, {expr}, {name})"
            for name, expr in label_exprs.items()
        },
    )
    for predict in (
        lambda df: winning.learn_grand_call_advice(df).drop("won"),
        lambda df: winning.learn_midgame_winner(turns, df).drop("won"),
        lambda df: behaviour.learn_call_behaviour(df, ratings).drop("called"),
        lambda df: behaviour.learn_partner_give(df).drop("actual_card"),
    ):
        assert_same_rows(
            predict(perturbed), collect_dicts(predict(rounds)), tolerance=1e-6
        )


def test_midgame_model_ignores_current_move_and_future_turns(spark, odd_dir):
    rounds = load(spark, odd_dir, "rounds")
    turns = load(spark, odd_dir, "turns")
    truncated = with_columns(
        turns.where(f"NOT ({HOLDOUT_FILTER} AND turn > 9)"),
        cards_played=f"if({HOLDOUT_FILTER} AND turn = 9, NULL, cards_played)",
    )
    expected = winning.learn_midgame_winner(turns, rounds).where("turn <= 9")
    assert_same_rows(
        winning.learn_midgame_winner(truncated, rounds),
        collect_dicts(expected),
        tolerance=1e-6,
    )


def test_card_values_match_ridge_regression(spark, input_dir):
    hands = read_rows_by_key(input_dir, "rounds", SEAT_KEY)
    complete_keys = [
        key for key in hands if all((*key[:2], seat) in hands for seat in range(4))
    ]
    features = np.array(
        [[card in hands[key]["start_cards"] for card in DECK] for key in complete_keys]
    ).reshape(-1, 56)
    margins = [
        hands[key]["score"] - hands[(*key[:2], (key[2] + 1) % 4)]["score"]
        for key in complete_keys
    ]
    penalty_rows = np.sqrt(0.001 * max(len(complete_keys), 1)) * np.eye(56)
    coefficients = np.linalg.lstsq(
        np.vstack([features, penalty_rows]), np.r_[margins, np.zeros(56)]
    )[0]
    expected = [
        {"card": card, "hands": int(n), "card_value": float(v)}
        for card, n, v in zip(DECK, features.sum(axis=0), coefficients)
    ]
    assert_same_rows(queries.learn_card_values(spark, input_dir), expected)


def test_player_styles_form_compact_clusters(spark, sample_dir):
    flags_by_player = {}
    for row in read_rows_by_key(sample_dir, "rounds", SEAT_KEY).values():
        gave_special_to_opponent = (
            row["deal_left"] in SPECIAL_CARDS or row["deal_right"] in SPECIAL_CARDS
        )
        flags_by_player.setdefault(row["player"], []).append(
            (
                row["gr_tichu"] | row["tichu"],
                row["deal_middle"] in TOP6,
                gave_special_to_opponent,
            )
        )
    rates = {
        name: dict(zip(STYLE_FEATURES, map(fmean, zip(*flags))))
        for name, flags in flags_by_player.items()
        if len(flags) >= 30
    }
    players = queries.learn_player_styles(spark, sample_dir)
    assert_same_rows(
        players.drop("style"),
        [{"player": name, **features} for name, features in rates.items()],
    )

    players_pdf = players.toPandas()
    points = players_pdf[list(STYLE_FEATURES)].to_numpy()
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[players_pdf["style"] == style].mean(axis=0) for style in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == players_pdf["style"]).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(points)), players_pdf["style"]].sum()
        <= 0.6 * (points**2).sum()
    )


@pytest.mark.parametrize(
    "calls", [[], [3], [3, 3, 3], [0, 0, 9], [0] * 20 + [1, 2, 30]]
)
def test_few_distinct_feature_vectors_get_one_cluster_each(spark, calls):
    rows = [
        make_seat_row(game_id, n, player=f"p{game_id}", tichu=int(n < n_calls))
        for game_id, n_calls in enumerate(calls)
        for n in range(30)
    ]
    players = learn_player_styles(make_df(spark, "rounds", rows)).collect()
    assert len(players) == len(calls)
    assert {row.style for row in players} == set(range(len(set(calls))))


def test_play_policy_generalises_to_other_players(spark, input_dir, sample_dir):
    strong_players = {
        row.player_id
        for row in load(spark, input_dir, "ratings").where("elo >= 1574").collect()
    }
    turns = {
        key: turn
        for key, turn in read_rows_by_key(input_dir, "turns", TURN_KEY).items()
        if turn["player"] not in strong_players
    }
    rows = queries.learn_play_policy(spark, input_dir).collect()
    assert sorted((row[:3], row.action == "pass") for row in rows) == sorted(
        (k, not t["cards_played"]) for k, t in turns.items()
    )
    assert all(0 <= row.p_action <= row.p_advised <= 1 for row in rows)
    if input_dir == sample_dir:
        majority_baseline = max(Counter(row.action for row in rows).values()) / len(
            rows
        )
        assert (
            fmean(row.action == row.advised_action for row in rows)
            > majority_baseline + 0.2
        )
