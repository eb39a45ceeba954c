"""Random tables that satisfy only the schema constraints. All data, including the corruption, is synthetic."""

from __future__ import annotations

from datetime import timedelta
from random import Random

from tests.support.made_up import (
    BASE_TIMESTAMP,
    make_game_row,
    make_header_lines,
    make_log_row,
    make_seat_row,
)
from tricktally.functions.cards import DECK, TOP8, TOP10

LOG_NAMES = [
    "bot",
    "",
    "ann",
    "Ann",
    "é",
    "é",
    "\U0001f0cf",
    "￮",
    'a,"b"',
    "x\\n",
    "BOMBE",
    "z(2)",
    "Ergebnis7",
]
NAMES = [*LOG_NAMES, " ann ", "two\nlines", "cr\r\nlf\r", "#", "null"]
INVALID_CARD_CODES = ["??", "", "gk", "S3 -", "B2,B3", "Dr ", "B1"]
NOISE_LINES = [
    "",
    " ",
    "Hinweis: 3 warten",
    "Wunsch:",
    "Wunsch: 9 \r",
    "Wunsch:A:B",
    "Tichu: (1)x ",
    "Tichu: (4)x",
]
NOISE_LINES += [
    "Drache an: (3)y",
    "(2)z passt. ",
    "(2)z:",
    "(1)q: Dr",
    "(0)a: B2  B3",
    "Schupfen:",
    "Ergebnis: 1 - 2",
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    rounds = _generate_rounds(rng, range(-2, 60))
    rounds += [
        {**row, "game_id": row["game_id"] + 2**33}
        for row in rounds
        if row["game_id"] % 9 == 0
    ]
    rounds += [
        {**row, "game_id": row["game_id"] + 2**34, "player": "ann"}
        for row in rounds
        if row["game_id"] == 9
    ]
    reruns = [
        {**row, "run_no": run_no}
        for run_no in (1, 2, 3)
        for row in _generate_rounds(rng, rng.sample(range(80), 15))
    ]
    reruns += [{**row, "run_no": 4} for row in rounds if row["game_id"] % 7 == 0]
    elos = [
        1437.0,
        1437.5,
        1574.0,
        1573.9,
        1500.0,
        1500.0,
        1200.0,
        1800.0,
        1650.0,
        1400.0,
    ]
    tables = {
        "rounds": _with_duplicates(rng, rounds),
        "rerun_rounds": _with_duplicates(rng, reruns),
        "turns": _with_duplicates(rng, _generate_turns(rng, rounds)),
        "games": _with_duplicates(rng, _generate_games(rng)),
        "ratings": [
            {"player_id": name, "elo": rng.choice(elos)}
            for name in [*NAMES[:-3], "idle"]
        ],
        "player_games": [
            {
                "player_id": rng.choice([*NAMES, "idle", None]),
                "games_played": rng.choice([None, 3, 9, 10, 10, 500]),
            }
            for _ in range(40)
        ],
        "game_logs": _generate_logs(rng),
    }
    tables["log_bundles"] = [
        {
            "file_path": f"old/{bundle_no % 2}/dump_{bundle_no // 2}.txt",
            "modified_at": BASE_TIMESTAMP,
            "log_text": "--END GAME--\n".join(
                _generate_game_text(rng) for _ in range(4)
            )
            + rng.choice(["", "--END GAME--\n"]),
        }
        for bundle_no in range(8)
    ]
    return tables


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Return the rows shuffled, with a sample duplicated and one row repeated many times."""
    rows = rows + rng.sample(rows, len(rows) // 50) + [rng.choice(rows)] * 70
    rng.shuffle(rows)
    return rows


def _generate_cards(rng: Random, size: int) -> list[str]:
    pool = rng.choice([DECK, DECK, TOP8 + TOP10 + DECK[:4], DECK[:14] + DECK[13::13]])
    cards = rng.sample(pool, size)
    if rng.random() < 0.15:
        cards = cards[: rng.choice([0, 1, size - 1, size])] + rng.choices(
            INVALID_CARD_CODES + cards, k=rng.randrange(3)
        )
    return cards


def _generate_rounds(rng: Random, game_ids) -> list[dict]:
    rows = []
    for game_id in game_ids:
        players = [rng.choice([*NAMES, "bot", "bot", "bot"]) for _ in range(4)]
        for round_no in sorted(rng.sample(range(12), rng.randint(1, 7))):
            points = rng.choice([-25, 0, 50, 50, 65, 125, 200, 300, 700])
            scores = (points, rng.choice([100 - points, 100 - points, 0, points]))[
                :: rng.choice([1, -1])
            ]
            if rng.random() < 0.1:
                players[rng.randrange(2)] = rng.choice(NAMES[:3])
            out_positions = rng.sample(
                rng.choice([[1.0, 2.0, 3.0, 4.0], [1.0, 2.0, 3.5, 3.5]]), 4
            )
            skip_perturbation = rng.random() < 0.2
            for seat in range(4):
                row = make_seat_row(
                    game_id,
                    round_no,
                    seat,
                    player=players[seat],
                    score=scores[seat % 2],
                    out_pos=out_positions[seat],
                )
                if skip_perturbation or rng.random() > 0.02:
                    rows.append(row if skip_perturbation else _perturb_row(rng, row))
    return rows


def _perturb_row(rng: Random, row: dict) -> dict:
    first_cards = _generate_cards(rng, 8)
    extra_cards = _generate_cards(rng, 6)
    return {
        **row,
        **{
            f"deal_{side}": rng.choice([*first_cards, *extra_cards, "??", "Hu"])
            for side in ("left", "middle", "right")
        },
        **{
            flag: int(rng.random() < 0.2)
            for flag in ("gr_tichu", "tichu", "bomb_received")
        },
        "gr_cards": first_cards,
        "extra_cards": extra_cards,
        "start_cards": _generate_cards(rng, 14),
        "wish": rng.choice(
            [None, None, None, "2", "10", "A", "k", " 9 ", "", "\t9", "2,3", "keiner"]
        ),
        "score": row["score"] + (7 if rng.random() < 0.01 else 0),
    }


def _generate_turns(rng: Random, rounds: list[dict]) -> list[dict]:
    seats_by_key = {(row["game_id"], row["round"], row["seat"]): row for row in rounds}
    rows = []
    for game_id, round_no in [
        *rng.sample(sorted({key[:2] for key in seats_by_key}), 40),
        (999, 0),
    ]:
        seat_rows = [
            seats_by_key.get((game_id, round_no, seat), make_seat_row(seat=seat))
            for seat in range(4)
        ]
        hands = [
            row["start_cards"] if rng.random() > 0.05 else _generate_cards(rng, 14)
            for row in seat_rows
        ]
        seat = rng.randrange(4)
        for turn in range(rng.choice([2, 30, 60])):
            seat = (seat + rng.choice([1] * 9 + [0, 2])) % 4
            played = None
            if rng.random() < 0.5:
                played = rng.sample(
                    hands[seat], min(len(hands[seat]), rng.choice([1, 1, 2, 3, 5]))
                )
                played += rng.choices(
                    DECK + ("Dr", "??") * 9,
                    k=rng.choice([0] * 9 + [2]) if played else 1,
                )
            row = {
                "game_id": game_id,
                "round": round_no,
                "turn": turn,
                "seat": seat,
                "player": seat_rows[seat]["player"],
                "cards": hands[seat],
                "corrupt_cards": [
                    card for card in played or [] if card not in hands[seat]
                ]
                or None,
                "cards_played": played,
                "tichu_called": rng.choice([0, 0, 1, None]),
                "dragon_passed_to": rng.choice(
                    [None, "nobody", *(row["player"] for row in seat_rows)]
                ),
            }
            hands[seat] = [card for card in hands[seat] if card not in (played or [])]
            if rng.random() > 0.02:
                rows.append(row)
    return rows


def _generate_games(rng: Random) -> list[dict]:
    def generate_team(names: list[str]) -> list[str] | None:
        size = rng.choice([None, 0, 1, 3] + [2] * 16)
        return None if size is None else rng.choices(names, k=size)

    rows = []
    for game_id in range(150):
        names = rng.choice(
            [[*NAMES, *["bot"] * 6]] * 8 + [["p", "q", "r"], [f"alone{game_id}"]]
        )
        for split_no in rng.sample([0, 1, 2, 5], rng.choice([1, 1, 1, 2])):
            time_offset = timedelta(
                minutes=30 * rng.randrange(150), microseconds=rng.choice([0, 0, 1])
            )
            played_at = None if rng.random() < 0.05 else BASE_TIMESTAMP + time_offset
            rows.append(
                make_game_row(
                    game_id,
                    generate_team(names),
                    generate_team(names),
                    int(rng.random() < 0.1),
                    split_no,
                    played_at,
                )
            )
    return rows


def _generate_logs(rng: Random) -> list[dict]:
    file_names = [f"{game_id}.txt" for game_id in range(60)] * 2 + [
        "007",
        "7.txt.1",
        "x7.txt",
        ".txt",
        "1" * 19,
        "٣.txt",
        "8\n.txt",
    ]
    rows_by_path = {}
    for file_name in file_names:
        modified_at = BASE_TIMESTAMP + timedelta(days=rng.choice([0, 0, 200]))
        row = make_log_row(
            _generate_game_text(rng), file_name, rng.randint(1, 3), modified_at
        )
        rows_by_path[row["file_path"]] = row
    duplicate_logs = make_log_row(row["log_text"], "59.txt", 9), make_log_row(
        row["log_text"] + "\0", "59.txt.1", 9
    )
    return [
        *rows_by_path.values(),
        *duplicate_logs,
        make_log_row("", "60.txt", 10),
        make_log_row("Ergebnis", "61.txt", 10),
    ]


def _generate_game_text(rng: Random) -> str:
    lines = rng.choice([[], ["Protokoll 5"]])
    for _ in range(rng.choice([0, 2, 4, 6, 8])):
        round_lines = _generate_round_lines(rng)
        lines += _corrupt_lines(rng, round_lines) if rng.random() < 0.7 else round_lines
    text = "\n".join(lines) + rng.choice(["", "\n", "\n", " \t\r\n\n"])
    return rng.choice(
        [text] * 20 + [text[: len(text) // 2], text.replace("\n", "\r\n")]
    )


def _generate_round_lines(rng: Random) -> list[str]:
    players = rng.choices(LOG_NAMES, k=4)
    deck = rng.sample(DECK[-24:], 24)
    dealt = [deck[seat::4] + rng.choice([[], [], [], [deck[0]]]) for seat in range(4)]
    hands, gives = [set(cards) for cards in dealt], []
    for seat in range(4):
        gives.append(rng.sample(sorted(hands[seat]), 3))
        hands[seat] -= set(gives[seat])
        for offset, card in enumerate(gives[seat], start=1):
            hands[(seat + offset) % 4].add(card)
    lines = make_header_lines(
        dealt,
        gives,
        players,
        *(rng.sample(range(4), rng.randrange(3)) for _ in range(2)),
        first=3,
    )
    final_active_seats = rng.choice([0, 1, 1, 1, 1, 2])
    while sum(map(bool, hands)) > final_active_seats:
        seat = rng.choice([seat for seat in range(4) if hands[seat]])
        tag = f"({seat}){players[seat]}"
        cards = rng.sample(
            sorted(hands[seat]), rng.randint(1, min(3, len(hands[seat])))
        )
        hands[seat] -= set(cards)
        lines.append(f"{tag}: {' '.join(cards)} ")
        lines += rng.choice([[], [], [f"Wunsch:{rng.choice(['', '8', 'K'])}"]])
        lines += rng.choices(
            [f"{tag} passt.", f"{tag} passt.", f"Tichu: {tag}", f"Drache an: {tag}"],
            k=rng.randrange(3),
        )
    return [
        *lines,
        f"Ergebnis: {rng.choice([-25, 50, 50, '007', 999999999, 1234567890])} - 50",
    ]


def _corrupt_lines(rng: Random, lines: list[str]) -> list[str]:
    for _ in range(rng.randint(1, 2)):
        line_index = rng.randrange(len(lines))
        line, char_index = lines[line_index], rng.randrange(len(lines[line_index]) + 1)
        cards = [token for token in line.split(" ") if token in DECK] or ["Dr"]
        replacements = [
            [],
            [line, line],
            [line[:char_index]],
            [line[:char_index] + "\0" + line[char_index:]],
            [line.rstrip()],
            [line + "  "],
            [line.replace(rng.choice(cards), rng.choice([*cards, "B2", "Dr"]))],
            [line.replace(cards[-1], cards[0])],
            [rng.choice(NOISE_LINES), line],
            [line, rng.choice(NOISE_LINES)],
        ]
        lines = lines[:line_index] + rng.choice(replacements) + lines[line_index + 1 :]
    return lines
