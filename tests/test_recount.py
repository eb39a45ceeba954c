"""Test card points recomputed from tricks against a reference implementation that tracks points per seat."""

from __future__ import annotations

from collections import defaultdict
from statistics import fmean

from tests.support.made_up import make_seat_row, make_turn_row
from tests.support.tables import (
    assert_same_rows,
    read_rows_by_key,
    collect_dicts,
    write_tables,
)
from tricktally.functions.cards import SUITS
from tricktally.play.queries import recount_card_points
from tricktally.schemas import SEAT_KEY, TURN_KEY

POINTS = {
    suit + rank: points
    for suit in SUITS
    for rank, points in (("5", 5), ("10", 10), ("K", 10))
}
POINTS |= {"Dr": 25, "Ph": -25}


def split_into_tricks(turns: list[dict]) -> list[list[dict]]:
    tricks, finished_seats, passes = [], set(), 0
    for turn in turns:
        if turn["cards_played"] is None:
            passes += 1
            continue
        last_play = tricks[-1][-1] if tricks else None
        if (
            last_play is None
            or "Hu" in last_play["cards_played"]
            or passes >= 4 - len(finished_seats | {last_play["seat"]})
        ):
            tricks.append([])
        tricks[-1].append(turn)
        passes = 0
        if set(turn["cards"]) <= set(turn["cards_played"]):
            finished_seats.add(turn["seat"])
    return tricks


def points_of_team_0(turns: list[dict], seats: list[dict]) -> int:
    positions = [seat["out_pos"] for seat in seats]
    first_out = positions.index(1)
    last_out = positions.index(4)
    dragon_recipient = [
        None,
        *(
            turn["dragon_passed_to"]
            for turn in turns
            if turn["dragon_passed_to"] is not None
        ),
    ][-1]
    seat_points = [0] * 4
    for trick in split_into_tricks(turns):
        owner = trick[-1]["seat"]
        if trick[-1]["cards_played"] == ["Dr"]:
            opponents = {(owner + 1) % 4, (owner + 3) % 4}
            owner = (
                last_out
                if last_out in opponents
                and seats[last_out]["player"] == dragon_recipient
                else min(opponents - {last_out})
            )
        seat_points[owner] += sum(
            POINTS.get(card, 0) for play in trick for card in play["cards_played"]
        )
    seat_points[(last_out + 1) % 4] += 100 - sum(seat_points)
    seat_points[first_out], seat_points[last_out] = (
        seat_points[first_out] + seat_points[last_out],
        0,
    )
    return seat_points[0] + seat_points[2]


def test_recount_matches_reference_implementation(spark, data_dir, sample_dir):
    hands = read_rows_by_key(data_dir, "rounds", SEAT_KEY)
    turns_by_round = defaultdict(list)
    for key, turn in sorted(read_rows_by_key(data_dir, "turns", TURN_KEY).items()):
        turns_by_round[key[:2]].append(turn)
    expected = []
    for (game_id, round_no), turns in turns_by_round.items():
        seats = [hands.get((game_id, round_no, seat)) for seat in range(4)]
        logged = None
        counted = None
        status = "not_archived"
        if all(seats):
            call_points = [
                max(200 * s["gr_tichu"], 100 * s["tichu"])
                * (1 if s["out_pos"] == 1 else -1)
                for s in seats
            ]
            logged = seats[0]["score"] - call_points[0] - call_points[2]
            positions = [seat["out_pos"] for seat in seats]
            if {1, 2} in ({*positions[0::2]}, {*positions[1::2]}):
                status = "double_victory"
                counted = 200 * (1 in positions[0::2])
            elif {1, 4} <= set(positions) and split_into_tricks(turns):
                status = "counted"
                counted = points_of_team_0(turns, seats)
            else:
                status = "no_plays" if {1, 4} <= set(positions) else "no_finish"
        comparison = {
            "logged": logged,
            "counted": counted,
            "agrees": None if counted is None else logged == counted,
        }
        expected.append(
            {"game_id": game_id, "round": round_no, "status": status, **comparison}
        )
    actual = collect_dicts(recount_card_points(spark, data_dir))
    assert_same_rows(actual, expected)
    if data_dir == sample_dir:
        assert fmean(bool(row["agrees"]) for row in actual) > 0.9


def test_recount_handles_double_victories_and_incomplete_rounds(spark, tmp_path):
    positions_by_round = {
        0: [1, 3.5, 2, 3.5],
        1: [3.5, 2, 3.5, 1],
        2: [1, 2, 3, 4],
        3: [1, 2, 3],
        4: [3, 2, 3, 4],
    }
    rounds = [
        make_seat_row(
            1, round_no, seat, out_pos=float(position), score=0 if seat % 2 else 200
        )
        for round_no, positions in positions_by_round.items()
        for seat, position in enumerate(positions)
    ]
    directory = write_tables(
        tmp_path,
        rounds=rounds,
        turns=[make_turn_row(0, 0, ["B2"], None, round=n) for n in positions_by_round],
    )
    assert [
        row[2:] for row in sorted(recount_card_points(spark, directory).collect())
    ] == [
        ("double_victory", 200, 200, True),
        ("double_victory", 200, 0, False),
        ("no_plays", 200, None, None),
        ("not_archived", None, None, None),
        ("no_finish", 200, None, None),
    ]
