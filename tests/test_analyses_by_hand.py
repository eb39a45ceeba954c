"""Test the smaller analyses on synthetic tables against hand-calculated results."""

from __future__ import annotations

import pytest

from tests.support.made_up import make_game_row, make_round_rows, make_turn_row
from tests.support.tables import write_tables
from tests.test_by_hand import RATINGS, hand
from tricktally.cli import run_query


@pytest.fixture
def check(spark, tmp_path):
    """Return a function that runs a query on the given tables and checks its output. Expected rows must be sorted."""

    def assert_query_result(
        query_name: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        actual = run_query(
            spark, query_name, write_tables(tmp_path, **{"ratings": RATINGS, **tables})
        ).collect()
        assert sorted(map(tuple, actual)) == [pytest.approx(row) for row in expected]

    return assert_query_result


def turns(*rounds: str) -> list[dict]:
    """Build turn rows from one 'seat: hand > play' list per round, e.g. '0: B2 B3 > B2, 1: G2'. Each row is duplicated."""
    rows = []
    for round_no, moves in enumerate(rounds):
        for turn, move in enumerate(moves.split(", ")):
            cards, _, played = move[3:].partition(">")
            rows += [
                make_turn_row(
                    turn,
                    int(move[0]),
                    cards.split(),
                    played.split() or None,
                    round=round_no,
                )
            ] * 2
    return rows


def update_rows(rows: list[dict], where: dict, **updates) -> list[dict]:
    return [row | updates if where.items() <= row.items() else row for row in rows]


def test_special_cards_whole_round(check):
    rounds = [
        *[hand(0, "Hu", deal_left="Hu")] * 2,
        hand(1, "Dr"),
        # In round 1, the only rated players with special cards are partners, and they win. Round 2 is a tie.
        *(
            hand(seat, card, round=1)
            for seat, card in enumerate(["Ma", "B2", "Ph", "Dr"])
        ),
        *(
            hand(seat, card, round=2, score=50)
            for seat, card in enumerate(["Ma", "B2"])
        ),
    ]
    expected = [
        ("high", False, 1, 100, 0, 0),
        ("high", True, 0, 0, 0, None),
        ("low", False, 2, 50, 1, 50),
        ("low", True, 2, 50, 2, 100),
        ("rated", False, 4, 200 / 3, 2, 50),
        ("rated", True, 2, 100 / 3, 2, 100),
    ]
    check("special_cards_whole_round", expected, rounds=rounds)


def test_special_card_routes(check):
    complete_round = [
        hand(0, "Hu Dr", deal_left="Hu", deal_right="Hu"),
        hand(1, extra_cards=["Ma"], deal_middle="Ma"),
        hand(2, deal_left="Ph"),
        hand(3, "Ph", deal_right="Ph"),
    ]
    expected = [
        ("high", "Ma", "middle", 1, 0, 0, 0),
        ("low", "Dr", "kept", 1, 1, 1, 1),
        ("low", "Hu", "left", 1, 1, 1, 1),
        ("unrated", "Ph", "right", 1, 0, 0, 0),
    ]
    check(
        "special_card_routes",
        expected,
        rounds=[*complete_round * 2, hand(0, "Ma", round=1)],
    )


def test_hand_strength(check):
    rounds = [
        hand(
            0, "Dr Ph BA GA BK BK ?? Ma", "Hu Ph", extra_cards=["RD", "SB", "G10", "B8"]
        )
    ] * 2
    expected = [
        (1, 0, 0, "dealt", 3, 5, 5, 1, True, 5),
        (1, 0, 0, "first8", 3, 5, 5, 1, True, 2),
        (1, 0, 0, "start", 2, 2, 1, 0, False, 0),
    ]
    check("hand_strength", expected, rounds=rounds)


def test_elo_strata(check):
    rounds = [
        hand(0),
        hand(0),
        hand(2),
        hand(3),
        hand(0, game_id=2, player="Ann"),
        hand(1, game_id=2),
    ]
    rounds += [hand(1, game_id=3, round=round_no, player="eve") for round_no in (0, 1)]
    expected = [
        ("high", 3, 2, 2, 3 / 8, (1574 + 2 * 1600) / 3, "eve", 2),
        ("low", 2, 1, 1, 2 / 8, 1437, "ann", 2),
        ("middle", 1, 1, 1, 1 / 8, 1437.01, "cat", 1),
        ("unrated", 2, 2, 2, 2 / 8, None, "Ann", 1),
    ]
    check(
        "elo_strata",
        expected,
        rounds=rounds,
        ratings=[*RATINGS, {"player_id": "eve", "elo": 1600.0}],
    )


def test_card_win_lift(check):
    rounds = [*[hand(0, "Dr Dr ??")] * 2, hand(1, "Dr"), hand(2), hand(0, round=1)]
    expected = [
        ("first8", "??", 2, 2, 1, 1 / 3, 3),
        ("first8", "B2", 2, 1, 1 / 2, 2 / 3, 3 / 4),
        ("first8", "Dr", 3, 2, 2 / 3, 1 / 2, 4 / 3),
        ("start", "B3", 5, 3, 3 / 5, None, None),
    ]
    check("card_win_lift", expected, rounds=rounds)


def test_card_pair_win_rates(check):
    rounds = [
        *[hand(0, "Ph B2 B10 Ph", gr_tichu=1)] * 2,
        hand(1, "B2 Ph", gr_tichu=1),
        hand(2, "B2 Ph ??"),
    ]
    expected = [
        ("??", "B2", 1, 0, 0, 0, 0, None),
        ("??", "Ph", 1, 0, 0, 0, 0, None),
        ("B10", "B2", 2, 2, 2, 2, 1, 1),
        ("B10", "Ph", 2, 2, 2, 2, 1, 1),
        ("B2", "Ph", 4, 2, 3, 2, 1 / 2, 2 / 3),
    ]
    check("card_pair_win_rates", expected, rounds=rounds)


def test_deal_fairness(check):
    rounds = [
        *[hand(0, "Dr Dr ??"), hand(1), hand(2), hand(3)] * 2,
        hand(0, "Ph", round=1),
    ]
    check(
        "deal_fairness",
        [("B2", 3, 3, 4), ("B4", 4, 0, 16 / 3), ("Dr", 1, 1, 6)],
        rounds=rounds,
    )


def test_cards_given_to_callers(check):
    callers = [hand(0, gr_tichu=1, deal_left="B7"), hand(1, gr_tichu=1)]
    rounds = [
        *callers * 2,
        hand(2, deal_middle="Dr", deal_right="b7"),
        hand(3, deal_left="Ma"),
    ]
    expected = [
        ("opponent", "1", 1, 1, 1),
        ("opponent", "7", 2, 1, 1 / 2),
        ("opponent", "unknown", 1, 0, 0),
        ("partner", "10", 1, 0, 0),
        ("partner", "Dragon", 1, 1, 1),
    ]
    check("cards_given_to_callers", expected, rounds=rounds)


def test_bomb_origins(check):
    # Every seat is also dealt B4. The Phoenix, the Mahjong and an ace cannot extend the B2-B5 run into a bomb.
    rounds = [
        *[hand(0, "G4 R4 S4")] * 2,
        hand(1, "B2 B3 B5 Ph BA", "S10 SB SD SK SA", bomb_received=1),
        hand(2, "Ma B2 B3 B5", "B9 B9 G9 R9", bomb_received=1),
    ]
    expected = [
        (False, False, 1, 1, 0, 0),
        (False, True, 1, 1, 0, 0),
        (True, False, 0, 1, 1, 1),
    ]
    check("bomb_origins", expected, rounds=rounds)


def test_wish_choices(check):
    rounds = [
        *[hand(0, wish=" k ", deal_left="GK")] * 2,
        hand(1, start="RK", wish="K"),
        hand(2, start="Dr", wish="Dr", deal_left="Dr"),
        hand(1, round=1, wish="D", deal_left="Dr"),
        hand(3, round=1, start="SD"),
    ]
    check(
        "wish_choices",
        [("D", 1, 0, 0, 1, 0), ("K", 2, 1, 1, 0, 1), ("other", 1, 0, 0, 0, 0)],
        rounds=rounds,
    )


def test_call_payoff(check):
    rounds = [
        hand(0, "Dr Dr BK", gr_tichu=1, tichu=1),
        hand(1, "Hu", tichu=1),
        hand(2),
        hand(3),
    ] * 2
    rounds += [
        hand(seat, "SA" if seat % 2 else "B2", round=1, score=0 if seat % 2 else 100)
        for seat in range(4)
    ]
    expected = [
        (0, "none", 4, 1, 50, 70),
        (0, "small", 1, 0, -40, -40),
        (1, "none", 2, 0, -100, -100),
        (2, "grand", 1, 1, 40, 40),
    ]
    check("call_payoff", expected, rounds=[*rounds, hand(0, round=2)])


def test_calls_by_score_gap(check):
    rounds = make_round_rows(1, 0, (50, 45)) * 2 + make_round_rows(1, 1, (900, 0))[:3]
    rounds += update_rows(make_round_rows(1, 2, (700, 0)), {"seat": 1}, tichu=1)
    rounds += update_rows(make_round_rows(1, 3, (0, 800)), {"seat": 0}, gr_tichu=1)
    expected = [
        (-500, "none", 2, 1, 0, 2),
        (-100, "none", 1, 1 / 2, 0, 1),
        (-100, "small", 1, 1 / 2, 0, 1),
        (0, "none", 6, 1, 2, 2),
        (500, "grand", 1, 1 / 2, 1, 0),
        (500, "none", 1, 1 / 2, 0, 0),
    ]
    check("calls_by_score_gap", expected, rounds=rounds)


def test_seat_substitutions(check):
    seat_history = [
        (0, "ann", 10),
        (1, "ann", 20),
        (1, "ann", 20),
        (3, "", 5),
        (4, "Ann", 1),
        (6, "ann", 100),
    ]
    rounds = [
        hand(1),
        hand(1, round=3),
        *(
            hand(0, round=n, player=name, score=score)
            for n, name, score in seat_history
        ),
    ]
    expected = [
        (1, 3, 0, "ann", "", False, 30),
        (1, 4, 0, "", "Ann", False, 35),
        (1, 6, 0, "Ann", "ann", True, 36),
    ]
    check("seat_substitutions", expected, rounds=rounds)


def test_game_totals(check):
    rounds = make_round_rows(1, 0, (900, 100)) * 2 + make_round_rows(
        1, 1, (100, 100), ("eve", "bob", "cat", "dan")
    )
    rounds += (
        make_round_rows(1, 2, (0, 500))[:3]
        + make_round_rows(2, 0, (1000, 0))
        + make_round_rows(2, 1, (0, 1000))
    )
    rounds += make_round_rows(3, 0, (-25, 999)) + make_round_rows(4)[1:]
    expected = [
        (1, 2, 5, 1000, 200, 1, 0, 0, True),
        (2, 2, 4, 1000, 1000, 1, 1, None, False),
        (3, 1, 4, -25, 999, 0, 1, 1, False),
    ]
    check("game_totals", expected, rounds=rounds)


def test_round_score_breakdown(check):
    rounds = [
        hand(0, gr_tichu=1, tichu=1, score=270),
        hand(1, score=-70),
        hand(2),
        hand(3, tichu=1),
    ] * 2
    rounds += [
        hand(seat, round=1, out_pos=pos, score=seat % 2 * 200)
        for seat, pos in enumerate([3.5, 1.0, 3.5, 2.0])
    ]
    expected = [
        (1, 0, 0, 270, 200, 70, False, True),
        (1, 0, 1, -70, -100, 30, False, True),
        (1, 1, 0, 0, 0, 0, False, True),
        (1, 1, 1, 200, 0, 200, True, True),
        (1, 2, 0, 130, 0, 130, False, False),
        (1, 2, 1, -30, 0, -30, False, False),
    ]
    check(
        "round_score_breakdown",
        expected,
        rounds=rounds + make_round_rows(1, 2, (130, -30)) + make_round_rows(1, 3)[1:],
    )


def test_opening_leads(check):
    turn_rows = turns(
        "3: S2, 0: Ma B2 > Ma B2, 1: B9 > B9",
        "2: Ma G2 > G2 Ma",
        "1: Hu Ma > Hu",
        "1: B2 > B2",
    )
    rounds = [
        *[hand(0, tichu=1)] * 2,
        hand(3),
        hand(2, round=1, tichu=1),
        hand(1, round=2, gr_tichu=1, tichu=1),
    ]
    check(
        "opening_leads",
        [("grand", 1, False, 1, 0, 2), ("small", 2, True, 2, 1, 2)],
        turns=turn_rows,
        rounds=rounds,
    )


def test_card_timing(check):
    turn_rows = turns(
        "0: Dr B2 G2 Hu > B2 G2, 1: B9, 0: Dr Hu > Dr, 0: Hu > Dr", "2: Dr B2 B2 > B2"
    )
    expected = [
        ("B2", 2, 2, 1, 0, 0, 3.5),
        ("B9", 1, 0, 0, 1, None, None),
        ("Dr", 2, 1, 1, 1 / 2, 2, 2),
        ("G2", 1, 1, 0, 0, 0, 4),
        ("Hu", 1, 0, 0, 1, None, None),
    ]
    check("card_timing", expected, turns=turn_rows)


def test_pass_rates_in_play(check):
    turn_rows = turns(
        "1: B9, 0: B2 B3 > B2, 1: B9, 2: G2, 3: S2, 0: B3 > B3, 1: B9 > B9"
    )
    expected = [
        ("high", "none", 1, 1, 1, 1),
        ("high", "opponent", 1, 2, 1, 1 / 2),
        ("low", "none", 2, 1, 0, 0),
        ("low", "self", 1, 1, 0, 0),
        ("middle", "partner", 1, 1, 1, 1),
        ("unrated", "opponent", 1, 1, 1, 1),
    ]
    check("pass_rates_in_play", expected, turns=turn_rows)


def test_dragon_gifts(check):
    turn_rows = turns(
        "1: B2 B3 B4 B5 > B4 B5, 0: Dr > Dr, 1: B2 B3, 3: S2 S3 S4",
        "1: B2 > B2, 2: Dr > Dr, 3: S2",
        *["2: G2, 0: Dr > Dr, 1: B2, 3: S2"] * 2,
    )
    # The last round is excluded because the receiver is the giver's partner.
    for round_no, receiver in enumerate(["dan", "bob", "bob", "cat"]):
        turn_rows = update_rows(
            turn_rows, {"round": round_no, "turn": 2}, dragon_passed_to=receiver
        )
    expected = [
        ("left", "equal", 1, 1 / 3),
        ("right", "fewer", 1, 1 / 3),
        ("right", "more", 1, 1 / 3),
    ]
    check("dragon_gifts", expected, turns=turn_rows)


def test_corrupt_card_audit(check):
    turn_rows = turns("0: B2 B3 > B2, 3: G5, 0: B3 > B2 ?? G5 G5 S9, 2: G5", "1: S9")
    turn_rows = update_rows(
        turn_rows, {"round": 0, "turn": 2}, corrupt_cards="B2 ?? G5 G5 S9".split()
    )
    expected = [
        (1, 0, 2, "??", 0, "unknown_code", None),
        (1, 0, 2, "B2", 0, "already_played", None),
        (1, 0, 2, "G5", 0, "other_seat", 2),
        (1, 0, 2, "S9", 0, "never_seen", None),
    ]
    check("corrupt_card_audit", expected, turns=turn_rows)


def test_elo_calibration(check):
    # Ann is rated 400 points above everyone else, so her expected score is ten times her opponent's.
    games = [make_game_row(game_id, ["ann"], ["bob"]) for game_id in (1, 3, 3, 4, 6)]
    games += [
        make_game_row(1, ["bob"], ["ann"], split_no=2),
        make_game_row(2, ["ann"], ["bob"], draw=1),
    ]
    games += [
        make_game_row(4, None, ["bob"], split_no=2),
        make_game_row(5, ["bob"], ["cat"]),
    ]
    expected = [
        (10, 4, 1 / 11, 1.5 / 4),
        (50, 2, 1 / 2, 1 / 2),
        (90, 4, 10 / 11, 2.5 / 4),
    ]
    check(
        "elo_calibration",
        expected,
        games=games,
        ratings=[{"player_id": "ann", "elo": 1900.0}],
    )


def test_partnership_records(check):
    strong, weak = ["cat", "ann"], ["bob", "dan"]
    games = [
        *[make_game_row(1, strong, weak)] * 2,
        make_game_row(2, weak, strong, draw=1),
        make_game_row(3, strong, weak),
    ]
    games += [
        make_game_row(3, weak, strong, split_no=2),
        make_game_row(4, ["bob", "bob"], weak),
        make_game_row(5, strong, None),
    ]
    expected = [
        ("ann", "cat", 3, 1, 1, 30 / 11, 1.5),
        ("bob", "dan", 4, 1, 1, 3 / 11 + 1 / 2, 1.5),
    ]
    check(
        "partnership_records",
        expected,
        games=games,
        ratings=[{"player_id": "ann", "elo": 2300.0}],
    )


def test_head_to_head(check):
    games = [
        *[make_game_row(1, ["ann", "ann"], ["bob"])] * 2,
        make_game_row(2, ["ann", "bob"], ["bob", "ann"]),
    ]
    games += [
        make_game_row(3, ["bob"], ["ann"], draw=1),
        make_game_row(4, ["ann"], ["bob"]),
        make_game_row(5, ["ann"], ["Bob"]),
    ]
    games += [make_game_row(4, ["ann"], None, split_no=2)]
    check(
        "head_to_head",
        [("Bob", "ann", 1, 0, 1, 0), ("ann", "bob", 3, 2, 1, 1)],
        games=games,
    )


def test_win_streaks(check):
    games = [
        make_game_row(game_id, ["ann"], ["bob"], split_no=2) for game_id in (1, 2, 2, 3)
    ]
    games += [
        make_game_row(3, ["bob"], ["ann"]),
        make_game_row(4, ["ann"], ["bob"], draw=1),
        make_game_row(5, ["bob"], ["ann"]),
    ]
    games += [
        make_game_row(6, None, ["ann"]),
        make_game_row(7, ["ann"], ["ann", "bob"]),
    ]
    check(
        "win_streaks",
        [("ann", 7, 3, 2, "draw", 1), ("bob", 6, 1, 3, "loss", 1)],
        games=games,
    )
