"""Builders for test rows and log text. All players, games and logs are synthetic."""

from __future__ import annotations

from datetime import datetime
from random import Random

from tricktally.functions.cards import DECK, RANKS, SUITS

PLAYERS = ("ann", "bob", "cat", "dan")
BASE_TIMESTAMP = datetime(2023, 1, 1)


def make_seat_row(game_id=1, round=0, seat=0, **overrides) -> dict:
    """Build a valid row of the rounds table. The defaults are consistent across the four seats of a round."""

    def get_dealt_cards(seat_no: int) -> list[str]:
        return list(DECK[seat_no % 4 :: 4])

    cards = get_dealt_cards(seat)
    received = [get_dealt_cards(seat - offset)[offset - 1] for offset in (1, 2, 3)]
    return {
        "game_id": game_id,
        "round": round,
        "seat": seat,
        "player": PLAYERS[seat],
        "gr_cards": cards[:8],
        "extra_cards": cards[8:],
        "deal_left": cards[0],
        "deal_middle": cards[1],
        "deal_right": cards[2],
        "start_cards": cards[3:] + received,
        "gr_tichu": 0,
        "out_pos": seat + 1.0,
        "wish": None,
        "tichu": 0,
        "score": 30 if seat % 2 else 70,
        "bomb_received": 0,
        **overrides,
    }


def make_round_rows(
    game_id=1, round=0, scores=(70, 30), players=PLAYERS, **overrides
) -> list[dict]:
    return [
        make_seat_row(
            game_id,
            round,
            seat,
            player=players[seat],
            score=scores[seat % 2],
            **overrides,
        )
        for seat in range(4)
    ]


def make_turn_row(
    turn: int,
    seat: int,
    cards: list[str],
    cards_played: list[str] | None,
    game_id=1,
    round=0,
) -> dict:
    key = {"game_id": game_id, "round": round, "turn": turn}
    return {
        **key,
        "seat": seat,
        "player": PLAYERS[seat],
        "cards": cards,
        "cards_played": cards_played,
    }


def make_game_row(
    game_id, winners, losers, draw=0, split_no=1, played_at=BASE_TIMESTAMP
) -> dict:
    return {
        "game_id": game_id,
        "winners": winners,
        "losers": losers,
        "draw": draw,
        "split_no": split_no,
        "played_at": played_at,
    }


def make_log_row(
    text: str, file_name="1.txt", split_no=1, modified_at=BASE_TIMESTAMP
) -> dict:
    return {
        "file_path": f"logs/split_{split_no}/{file_name}",
        "split_no": split_no,
        "modified_at": modified_at,
        "log_text": text,
    }


def generate_plausible_play(rng: Random) -> list[str]:
    """Generate a random valid or nearly valid card combination."""
    rank_counts = rng.choice(
        [
            [1],
            [2],
            [3],
            [4],
            [3, 2],
            [2, 3],
            [2] * rng.randint(2, 4),
            [1] * rng.randint(4, 13),
        ]
    )
    lowest_rank = rng.randint(0, len(RANKS) - len(rank_counts))
    suits = SUITS[: rng.choice([max(rank_counts), 4, 4])]
    cards = [
        suit + RANKS[lowest_rank + i]
        for i, count in enumerate(rank_counts)
        for suit in rng.sample(suits, count)
    ]
    for extra_card in rng.sample(
        ["Ph", "Ph", "Ph", "Ma", "Ma", "Hu", "Dr", "??", rng.choice(DECK)],
        rng.choice([0, 1, 1, 2]),
    ):
        index = rng.randrange(len(cards))
        cards[index : index + rng.randrange(2)] = [extra_card]
    return cards


def make_header_lines(
    dealt, gives, players=PLAYERS, grand=(), bombs=(), first=8
) -> list[str]:
    """Build the lines from the round marker to the body marker, given each seat's hand and three exchanged cards."""
    tags = [f"({seat}){name}" for seat, name in enumerate(players)]
    return [
        "---------------Gr.Tichukarten------------------",
        *(f"{tag} {' '.join(cards[:first])} " for tag, cards in zip(tags, dealt)),
        "---------------Startkarten------------------",
        *(f"{tag} {' '.join(cards)} " for tag, cards in zip(tags, dealt)),
        *(f"Grosses Tichu: {tags[seat]}" for seat in grand),
        "Schupfen:",
        *(
            f"{tags[seat]} gibt: "
            + "".join(
                f"{players[(seat + i + 1) % 4]}: {card} - "
                for i, card in enumerate(gives[seat])
            )
            for seat in range(4)
        ),
        *([f"BOMBE: {' '.join(tags[seat] for seat in bombs)} "] if bombs else []),
        "---------------Rundenverlauf------------------",
    ]


def make_round_text(
    hands: str, moves: str, score_line="Ergebnis: 70 - 30", **header_kwargs
) -> str:
    """Build the log text of a round in which the seats hold ``hands`` ('B2 B3 / G2 / R2 / S2') after the exchange.

    Each seat also receives three placeholder cards (x01 is passed from seat 0 to seat 1). ``moves`` is comma-separated:
    '0 B2 B3' is a play, '1' is a pass, '2 *' plays that seat's placeholders, and any other text is written verbatim.
    """
    gives = [
        [f"x{seat}{(seat + offset) % 4}" for offset in (1, 2, 3)] for seat in range(4)
    ]
    dealt = [hand.split() + given for hand, given in zip(hands.split("/"), gives)]

    def format_move(move: str) -> str:
        if not move[:1].isdigit():
            return move
        seat, cards = int(move[0]), move[2:]
        cards = cards.replace(
            "*", " ".join(f"x{giver}{seat}" for giver in range(4) if giver != seat)
        )
        return f"({seat}){PLAYERS[seat]}" + (f": {cards} " if cards else " passt.")

    return "\n".join(
        [
            *make_header_lines(dealt, gives, first=2, **header_kwargs),
            *map(format_move, moves.split(", ")),
            score_line,
            "",
        ]
    )
