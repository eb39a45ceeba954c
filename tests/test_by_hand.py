"""Tests for the main reports on synthetic tables small enough to verify by hand."""

from __future__ import annotations

import pytest

from tests.support.made_up import make_round_rows, make_seat_row, make_turn_row
from tests.support.tables import make_df
from tricktally.games.outcomes import game_outcomes
from tricktally.plans.reports import study_archive
from tricktally.play.tricks import tricks
from tricktally.reports.cards import top_cards_report
from tricktally.reports.hand_quality import full_report
from tricktally.reports.special_cards import special_cards_report
from tricktally.schemas import SchemaError
from tricktally.sources.legacy import ROUND_COLUMN_RENAMES

# Boundary values: ann is at the low cutoff, bob at the high cutoff, cat just above the low one, and dan is unrated.
RATINGS = [
    {"player_id": name, "elo": elo}
    for name, elo in {"ann": 1437.0, "bob": 1574.0, "cat": 1437.01}.items()
]


def hand(seat: int, first8: str = "B2", start: str = "B3", **overrides) -> dict:
    defaults = {
        "extra_cards": ["B4"],
        "deal_left": "B5",
        "deal_middle": "B10",
        "deal_right": "B7",
    }
    return make_seat_row(
        seat=seat,
        gr_cards=first8.split(),
        start_cards=start.split(),
        **{**defaults, **overrides},
    )


HANDS = [
    *[hand(0, "Dr Ph BA GA", "Hu", gr_tichu=1)] * 2,
    hand(1, "BK GK RK BA Hu", gr_tichu=1, deal_middle="Hu"),
    hand(2, start="Dr Ph", tichu=1, bomb_received=1),
    hand(3),
]


def test_full_report(spark):
    rows = full_report(
        make_df(spark, "rounds", HANDS), make_df(spark, "ratings", RATINGS)
    ).collect()
    actual = {" ".join(row[:3]): row[3:] for row in rows}
    expected = {
        "low all_wins any": (2, 2, 100),
        "high all_wins any": (1, 0, 0),
        "all all_wins any": (5, 2, 40),
        "all grand_wins top8": (2, 2, 100),
        "all grand_wins top10": (3, 2, 200 / 3),
        "all grand_wins top10_two_kings": (2, 2, 100),
        "all small_wins dragon_phoenix": (1, 0, 0),
        "low small_wins any": (0, 0, None),
        "high grand_calls top10": (1, 1, 100),
        "all either_calls bomb": (1, 1, 100),
        "all either_calls dragon_phoenix": (1, 0, 0),
        "all dog first8": (1, 0, 0),
        "all dog to_partner": (1, 0, 0),
        "all dog received": (2, 2, 100),
    }
    assert len(actual) == 96 and {name: actual[name] for name in expected} == expected


def test_special_cards_report(spark):
    rounds = [
        # Ann passes the Dog and wins against bob; her row is duplicated.
        *[hand(0, "Hu", deal_left="Hu")] * 2,
        hand(1, "Dr"),
        # Only ann and cat qualify in this round, so only one team's score is present and there is no winner.
        *(
            hand(seat, card, round=1)
            for seat, card in enumerate(["Ma", "B2", "Ph", "Dr"])
        ),
    ]
    assert sorted(
        special_cards_report(
            make_df(spark, "rounds", rounds), make_df(spark, "ratings", RATINGS)
        ).collect()
    ) == [
        ("high", False, 1, 100, 0, 0),
        ("high", True, 0, 0, 0, None),
        ("low", False, 1, pytest.approx(100 / 3), 0, 0),
        ("low", True, 2, pytest.approx(200 / 3), 2, 100),
        ("rated", False, 3, 60, 0, 0),
        ("rated", True, 2, 40, 2, 100),
    ]


def test_game_outcomes(spark):
    changed_players = ("eve", "bob", "cat", "dan")
    rounds = [
        *make_round_rows(1, 0, (70, 30)) + make_round_rows(1, 1, (0, 200)),
        *make_round_rows(2, 0, (70, 30)) + make_round_rows(2, 1, (30, 70)),
        *make_round_rows(3, 0, (70, 30)) * 2 + make_round_rows(3, 1, (30, 70)),
        *make_round_rows(4, 0) + make_round_rows(4, 1, players=changed_players),
        *make_round_rows(5)[1::2],
    ]
    assert sorted(game_outcomes(make_df(spark, "rounds", rounds)).collect()) == [
        (1, ["bob", "dan"], ["ann", "cat"], 0),
        (2, ["ann", "cat"], ["bob", "dan"], 1),
        (3, ["ann", "cat"], ["bob", "dan"], 0),
        (5, None, ["bob", "dan"], 1),
    ]


def test_top_cards_with_tie_at_cutoff(spark):
    rounds = [
        hand(0, "Dr", "SA S9 B9 B8 B7 B6 B5 B2 B10", gr_tichu=1),
        *[hand(0, start="SA", round=1, tichu=1)] * 2,
    ]
    actual = sorted(
        top_cards_report(
            make_df(spark, "rounds", [*rounds, hand(1, start="S9")])
        ).collect()
    )
    tied_rows = [
        ("all", rank, card, 1)
        for rank, card in enumerate("B10 B2 B5 B6 B7 B8 B9".split(), start=2)
    ]
    assert actual == [
        ("all", 1, "SA", 3),
        *tied_rows,
        ("grand", 1, "Dr", 1),
        ("small", 1, "SA", 2),
    ]


def test_tricks(spark):
    # Seat 3 goes out with the Dragon, so two passes are enough to end the following trick.
    moves = "0 Hu, 2 B5, 3 Dr, 0, 1, 2, 0 BK Ph, 1, 2, 0 B10, 1 BA".split(", ")
    turns = [
        make_turn_row(turn, int(seat), cards + ["S2"] * (seat != "3"), cards or None)
        for turn, (seat, *cards) in enumerate(map(str.split, moves))
    ]
    actual = sorted(
        row[2:] for row in tricks(make_df(spark, "turns", turns + turns[3:4])).collect()
    )
    assert actual == [
        (0, 0, 0, 0, 1, 0),
        (1, 1, 2, 3, 2, 30),
        (2, 6, 0, 0, 1, -15),
        (3, 9, 0, 1, 2, 10),
    ]


def test_study_archive_writes_and_prints_reports_for_legacy_schema(
    spark, tmp_path, capsys
):
    legacy_df = make_df(spark, "rounds", HANDS).toDF(*ROUND_COLUMN_RENAMES)
    legacy_df.write.parquet(f"{tmp_path}/rounds")
    legacy_df.drop("deal-left").write.parquet(f"{tmp_path}/short")
    make_df(spark, "ratings", RATINGS).toDF("Player_ID", "ELO").write.parquet(
        f"{tmp_path}/ratings"
    )
    with pytest.raises(SchemaError, match="deal_left is missing"):
        study_archive(
            spark, f"{tmp_path}/short", f"{tmp_path}/ratings", f"{tmp_path}/out"
        )

    rows = study_archive(
        spark, f"{tmp_path}/rounds", f"{tmp_path}/ratings", f"{tmp_path}/out"
    ).collect()
    assert len(rows) == 96 + 5 + 4 and len(list((tmp_path / "out").iterdir())) == 3
    assert {
        ("full_report", "all", "all_wins", "any", None, 5, 2, 40),
        ("top_cards_report", "all", "grand", "Dr", 2, None, 2, None),
        ("pass_rank_freq", "all", "middle", "Dog", 2, 5, 1, 20),
    } <= set(rows)
    stdout = " ".join(capsys.readouterr().out.split())
    ordered_snippets = [
        "low, grand_wins any 100.0% (2 of 2)",
        "high, dog",
        "top10 66.7% (2 of 3)",
        "1. BA 2 2. Dr 2",
    ]
    offsets = [
        stdout.index(snippet)
        for snippet in [*ordered_snippets, "middle 1. 10 4 0.800 2. Dog 1 0.200"]
    ]
    assert offsets == sorted(offsets)
