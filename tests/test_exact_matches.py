"""Tests that deals, hands and names are matched by exact value. All rounds and card codes are synthetic."""

from __future__ import annotations

from tests.support.made_up import make_round_rows, make_seat_row, make_turn_row
from tests.support.tables import make_df
from tricktally.archive import duplicates
from tricktally.archive.reconciliation import reconcile_turns_rounds


def test_find_duplicate_deals_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "set_number", lambda *columns: "0L")
    rounds = [
        *make_round_rows(1, extra_cards=["x", "y"]),
        *make_round_rows(2, extra_cards=["x", "z"]),
        *make_round_rows(3, extra_cards=["y", "x", "x"]),
        *make_round_rows(4, players=["w", "x", "y", "z"], extra_cards=["z", "x"]),
        *make_round_rows(5),
    ]
    actual = duplicates.find_duplicate_deals(make_df(spark, "rounds", rounds)).collect()
    assert sorted(map(tuple, actual)) == [(3, 0, 1, 0, True), (4, 0, 2, 0, False)]


def test_hands_are_compared_as_sets_including_unknown_card_codes(spark):
    hands = [
        ["y", "B2", "x", "x"],
        ["B2", "x", "z"],
        ["B2", "xy"],
        ["B2"],
        ["B3", "x", "y"],
    ]
    turns = [
        make_turn_row(0, 0, cards, cards, round=round_no)
        for round_no, cards in enumerate(hands)
    ]
    rounds = [
        make_seat_row(round=round_no, start_cards=["B2", "x", "y"], out_pos=1.0)
        for round_no in range(len(hands))
    ]
    result_df = reconcile_turns_rounds(
        make_df(spark, "turns", turns), make_df(spark, "rounds", rounds)
    ).orderBy("round")
    assert [row.status for row in result_df.collect()] == [
        "match",
        *["hand_mismatch"] * 4,
    ]
