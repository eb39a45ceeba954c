"""Slow, line-by-line reference parser for the log format, used to validate the set-based ingestion."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cache

PLAYER_TAG_PATTERN = r"\((?P<seat>[0-3])\)(?P<player>[^ :]*)"
CARDS_PATTERN = r"(?P<cards>[^ :]+( [^ :]+)*)"
MOVE_PATTERNS = {
    "play": rf"{PLAYER_TAG_PATTERN}: {CARDS_PATTERN} *",
    "pass": rf"{PLAYER_TAG_PATTERN} passt\. *",
    "call": rf"Tichu: {PLAYER_TAG_PATTERN} *",
    "dragon": rf"Drache an: {PLAYER_TAG_PATTERN} *",
    "wish": r"Wunsch:(?P<detail>.*)",
    "blank": "",
    "unknown": r"(?P<detail>.*)",
}


class ParseError(Exception):
    """Raised for an invalid log or round. The message is the quarantine reason."""


@dataclass
class Seat:
    player: str
    first: set
    dealt: set = field(default_factory=set)
    gives: tuple = ()
    hand: set = field(default_factory=set)
    grand: bool = False
    bomb: bool = False


def require(condition, reason: str):
    if not condition:
        raise ParseError(reason)
    return condition


def trimmed_lines(text: str) -> list[str]:
    return text.strip(" \t\r\n").split("\n")


def split_round_texts(text: str) -> list[str]:
    return re.split(r"-{15}Gr\.Tichukarten-{18}\n", text.replace("\0", ""))[1:]


def halves(text: str) -> tuple[str, list[str]]:
    marker = require(re.search(r"-{15}Rundenverlauf-{18}\n", text), "no_body")
    return text[: marker.start()], trimmed_lines(text[marker.end() :])


@cache
def read_move(line: str) -> dict:
    kind, groups = next(
        (kind, m.groupdict())
        for kind, pattern in MOVE_PATTERNS.items()
        if (m := re.fullmatch(pattern, line, re.S))
    )
    return {
        "kind": kind,
        "seat": int(groups["seat"]) if "seat" in groups else None,
        "player": groups.get("player"),
        "cards": groups["cards"].split(" ") if "cards" in groups else None,
        "detail": groups.get("detail"),
    }


def parse_header(header: str) -> tuple[list[Seat], int]:
    """Return the seats after the card exchange and the minimum number of cards any seat successfully gave."""
    lines = header.split("\n")

    def consume_line(pattern: str, expected_seat: int | None = None) -> re.Match:
        match = require(lines and re.fullmatch(pattern, lines.pop(0), re.S), "bad_head")
        require(
            expected_seat is None or match["seat"] == str(expected_seat), "bad_head"
        )
        return match

    seats = [
        Seat(m["player"], set(m["cards"].split(" ")))
        for m in (
            consume_line(f"{PLAYER_TAG_PATTERN} {CARDS_PATTERN} *", i) for i in range(4)
        )
    ]
    consume_line("-{15}Startkarten-{18}")
    for seat_no, seat in enumerate(seats):
        seat.dealt = seat.first | set(
            consume_line(f"{PLAYER_TAG_PATTERN} {CARDS_PATTERN} *", seat_no)[
                "cards"
            ].split(" ")
        )
        seat.hand = set(seat.dealt)
    while (line_match := consume_line("[^0-9]*([0-3]?).*"))[0] != "Schupfen:":
        if line_match[1]:
            seats[int(line_match[1])].grand = True
    for seat_no, seat in enumerate(seats):
        seat.gives = consume_line(
            f"{PLAYER_TAG_PATTERN} gibt:" + " [^ :]*: ([^ :]+) -" * 3 + " *", seat_no
        ).groups()[2:]
    if len(lines) > 1:
        for tag in (
            consume_line(f"BOMBE:( {PLAYER_TAG_PATTERN})+ *")[0]
            .rstrip(" ")
            .split(" ")[1:]
        ):
            seats[int(tag[1])].bomb = True
    require(lines == [""], "bad_head")

    first_failure_by_seat = {}
    for seat_no, give_index in (
        (seat_no, give_index) for seat_no in range(4) for give_index in range(3)
    ):
        card = seats[seat_no].gives[give_index]
        if seat_no in first_failure_by_seat or card not in seats[seat_no].hand:
            first_failure_by_seat.setdefault(seat_no, give_index)
        else:
            seats[seat_no].hand -= {card}
            seats[(seat_no + give_index + 1) % 4].hand |= {card}
    return seats, min(first_failure_by_seat.values(), default=3)


def seat_rows(text: str, needed_gives: int = 3) -> list[dict]:
    header, body = halves(text)
    seats, min_gives = parse_header(header)
    scores = require(
        re.fullmatch(r"Ergebnis: (-?[0-9]{1,9}) - (-?[0-9]{1,9}) *", body[-1]),
        "bad_score",
    ).groups()
    require(min_gives >= needed_gives, "bad_pass")
    hands, finish_order, moves = [seat.hand for seat in seats], [], []
    for move in map(read_move, body[:-1]):
        require(move["kind"] != "blank", "blank_line")
        require(
            move["kind"] != "wish" or (moves and moves[-1]["kind"] in ("play", "pass")),
            "bad_wish",
        )
        moves.append(move)
        if move["kind"] == "play":
            remaining_cards = hands[move["seat"]] - set(move["cards"])
            require(
                len(remaining_cards) + len(move["cards"]) == len(hands[move["seat"]]),
                "bad_play",
            )
            hands[move["seat"]] = remaining_cards
            finish_order += [] if remaining_cards else [move["seat"]]
        if len(finish_order) == 3 or (
            len(finish_order) == 2 and sum(finish_order) % 2 == 0
        ):
            break
    else:
        raise ParseError("unfinished_round")
    wishes = [
        {previous["seat"]: move["detail"]}
        for previous, move in zip(moves, moves[1:])
        if move["kind"] == "wish"
    ]
    return [
        {
            "seat": seat_no,
            "player": seat.player,
            "gr_cards": sorted(seat.first),
            "extra_cards": sorted(seat.dealt - seat.first),
            **dict(zip(("deal_left", "deal_middle", "deal_right"), seat.gives)),
            "start_cards": sorted(seat.hand),
            "gr_tichu": int(seat.grand),
            "out_pos": (
                finish_order.index(seat_no) + 1.0
                if seat_no in finish_order
                else (len(finish_order) + 5) / 2
            ),
            "wish": [{}, *wishes][-1].get(seat_no) or None,
            "tichu": int(
                any(
                    move["kind"] == "call" and move["seat"] == seat_no for move in moves
                )
            ),
            "score": int(scores[seat_no % 2]),
            "bomb_received": int(seat.bomb),
        }
        for seat_no, seat in enumerate(seats)
    ]


def turn_rows(text: str) -> list[dict]:
    header, body = halves(text)
    seats, _ = parse_header(header)
    moves = [read_move(line) for line in body[:-1]]
    for move in moves:
        require(move["kind"] not in ("blank", "unknown"), f"{move['kind']}_line")
    # Encode each move as one character so that ordering rules can be written as regular expressions.
    move_codes = {"play": "p", "pass": "-", "call": "c", "dragon": "g", "wish": "w"}
    encoded_moves = "".join(
        "D" if "Dr" in (move["cards"] or []) else move_codes[move["kind"]]
        for move in moves
    )
    dragon_beaten = re.fullmatch("[^g]*D[^Dg]*p[^D]*", encoded_moves)
    dragon_receiver = (
        moves[encoded_moves.rindex("g")]["player"]
        if "g" in encoded_moves and not dragon_beaten
        else None
    )
    rows = []
    for move_index, move in enumerate(moves):
        if encoded_moves[move_index] not in "Dp-":
            continue
        previous_plays = (
            row["cards_played"] or [] for row in rows if row["seat"] == move["seat"]
        )
        hand = seats[move["seat"]].hand.difference(*previous_plays)
        played = move["cards"] or []
        follows_last_dragon = (
            re.search("D[cgw]*$", encoded_moves[:move_index])
            and "D" not in encoded_moves[move_index:]
        )
        rows.append(
            {
                "turn": len(rows),
                "seat": move["seat"],
                "player": move["player"],
                "cards": sorted(hand),
                "corrupt_cards": [
                    card
                    for i, card in enumerate(played)
                    if card not in hand - set(played[:i])
                ]
                or None,
                "cards_played": move["cards"],
                "tichu_called": int(
                    bool(re.search("c[^Dp]*$", encoded_moves[:move_index]))
                ),
                "dragon_passed_to": dragon_receiver if follows_last_dragon else None,
            }
        )
    return require(rows, "no_turns")


def ingest(logs: list[dict], parse_round=seat_rows) -> tuple[list[dict], list[dict]]:
    """Parse single-game logs and return the accepted rows and quarantine records."""
    rows, quarantine = [], []
    for log in logs:
        stem = log["file_path"].rpartition("/")[2].partition(".")[0]
        try:
            require(re.fullmatch("[0-9]{1,18}", stem), "bad_name")
            require(
                "Ergebnis" in trimmed_lines(log["log_text"].replace("\0", ""))[-1],
                "incomplete_file",
            )
            require(split_round_texts(log["log_text"]), "no_rounds")
        except ParseError as error:
            quarantine.append(
                {"file_path": log["file_path"], "round": -1, "reason": str(error)}
            )
        else:
            _parse_game(
                log["file_path"],
                int(stem),
                log["log_text"],
                parse_round,
                rows,
                quarantine,
            )
    return rows, quarantine


def ingest_bundles(bundles: list[dict]) -> tuple[list[dict], list[dict]]:
    """Parse multi-game log bundles and return the accepted rows and quarantine records."""
    rows, quarantine = [], []
    for bundle in bundles:
        file_name = bundle["file_path"].rpartition("/")[2]
        for game_index, text in enumerate(
            re.split("--END GAME--\n", bundle["log_text"].replace("\0", ""))
        ):
            _parse_game(
                bundle["file_path"],
                f"{file_name}_{game_index}",
                text,
                seat_rows,
                rows,
                quarantine,
            )
    return rows, quarantine


def _parse_game(
    file_path: str, game_id, text: str, parse_round, rows: list, quarantine: list
) -> None:
    for round_no, round_text in enumerate(split_round_texts(text)):
        try:
            rows += [
                {"file_path": file_path, "game_id": game_id, "round": round_no, **row}
                for row in parse_round(round_text)
            ]
        except ParseError as error:
            quarantine.append(
                {"file_path": file_path, "round": round_no, "reason": str(error)}
            )
