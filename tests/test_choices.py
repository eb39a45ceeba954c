"""Tests for turn options and minimum plays per hand against brute-force references. All hands are synthetic."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.made_up import generate_plausible_play, make_seat_row, make_turn_row
from tests.support.plain_plays import possible_combinations
from tests.support.tables import (
    assert_same_rows,
    read_rows_by_key,
    make_df,
    get_physical_plan,
    read_rows,
    collect_dicts,
    settings,
)
from tricktally.functions.cards import DECK, card_mask, of_rank
from tricktally.operators.seats import deduplicate_turns
from tricktally.play import division, queries
from tricktally.play.choices import turn_choices
from tricktally.play.hand_shapes import fewest_plays, with_fewest_plays, with_shape
from tricktally.play.tricks import turn_sequences
from tricktally.schemas import SEAT_KEY, TURN_KEY
from tricktally.settings import TASK_ROWS


@cache
def valid_plays(hand: frozenset) -> list[frozenset]:
    subsets = (
        cards for size in range(1, len(hand) + 1) for cards in combinations(hand, size)
    )
    return [frozenset(cards) for cards in subsets if possible_combinations(list(cards))]


def reference_classify_play(cards, top_play: tuple | None) -> tuple:
    """Return the combination type, length and value of a play, given the trick's current top play."""
    if list(cards) == ["Ph"]:
        return (
            "single",
            1,
            (
                min(top_play[2] + 0.5, 14.5)
                if top_play and top_play[0] == "single"
                else 1.5
            ),
        )
    name, value = max(possible_combinations(list(cards)), default=("invalid", None))
    return name, len(cards), value


def beats(play: tuple, other: tuple) -> bool:
    if play[:2] == other[:2]:
        return play[2] > other[2]
    return play[0] == "bomb" and (other[0] != "bomb" or play[1] > other[1])


def reference_evaluate_turn(turn: dict, top_play: tuple | None) -> dict:
    if top_play and top_play[0] == "invalid":
        return {"n_options": None, "n_bombs": None, "decision": "unknown"}
    plays = {
        cards: reference_classify_play(cards, top_play)
        for cards in valid_plays(frozenset(turn["cards"]))
    }
    options = {
        cards: play
        for cards, play in plays.items()
        if not top_play or beats(play, top_play)
    }
    played = turn["cards_played"]
    if played is None:
        decision = "chosen_pass" if options else "forced_pass"
    elif len(set(played)) < len(played) or frozenset(played) not in options:
        decision = "illegal"
    else:
        decision = (
            "costlier"
            if any(
                beats(reference_classify_play(played, top_play), play)
                for play in options.values()
            )
            else "cheapest"
        )
    n_bombs = sum(play[0] == "bomb" for play in options.values())
    return {"n_options": len(options), "n_bombs": n_bombs, "decision": decision}


def replay_turns(turns: list[dict]) -> list[dict]:
    rounds, results = defaultdict(dict), []
    for turn in turns:
        rounds[turn["game_id"], turn["round"]][turn["turn"]] = turn
    for turns_by_number in rounds.values():
        top_play = None
        top_seat = None
        passes = 0
        finished_seats = set()
        for _, turn in sorted(turns_by_number.items()):
            top_play = (
                top_play if passes < 4 - len(finished_seats | {top_seat}) else None
            )
            results.append(
                {
                    **{name: turn[name] for name in TURN_KEY},
                    "leads": top_play is None,
                    **reference_evaluate_turn(turn, top_play),
                }
            )
            passes += 1
            if played := turn["cards_played"]:
                top_play = (
                    None
                    if "Hu" in played
                    else reference_classify_play(played, top_play)
                )
                top_seat = turn["seat"]
                passes = 0
                finished_seats |= (
                    {turn["seat"]} if set(turn["cards"]) <= set(played) else set()
                )
    return results


def reference_min_plays(hand: frozenset) -> int:
    @cache
    def solve(remaining: frozenset) -> int:
        return (
            1
            + min(
                solve(remaining - play)
                for play in valid_plays(hand)
                if min(remaining) in play <= remaining
            )
            if remaining
            else 0
        )

    return solve(hand)


def compute_min_plays(spark, hands: list) -> list[int]:
    df = spark.createDataFrame(
        [(n, sorted(hand)) for n, hand in enumerate(hands)],
        "n int, cards array<string>",
    )
    result_df = with_fewest_plays(with_shape(df.withColumn("hand", card_mask("cards"))))
    return [row.n_plays for row in sorted(result_df.collect())]


def test_turn_choices_match_brute_force(spark):
    rng, turns = Random(8), []
    for round_no in range(500):
        lead_play = rng.choice(
            [generate_plausible_play(rng)] * 5 + [["Ph"], ["Dr"], ["SA"]]
        )
        for turn in range(4):
            similar_play = min(
                (generate_plausible_play(rng) for _ in range(6)),
                key=lambda cards: abs(len(cards) - len(lead_play)),
            )
            hand = [
                *similar_play,
                *rng.sample(["Ph", "Ma", "Hu"], 1),
                *generate_plausible_play(rng),
            ][:10]
            played = (
                lead_play
                if turn == 0
                else rng.choice([None, similar_play, similar_play, ["Ph"], hand[:1]])
            )
            turns.append(make_turn_row(turn, turn, hand, played, round=round_no))
    expected = replay_turns(turns)
    assert_same_rows(turn_choices(make_df(spark, "turns", turns + turns[:9])), expected)
    assert min(Counter(row["decision"] for row in expected).values()) > 50


def test_turn_choices_on_irregular_rounds_processed_in_chunks(
    spark, odd_dir, as_if_large
):
    turns = [
        {**turn, "cards": turn["cards"][:7]} for turn in read_rows(odd_dir, "turns")
    ]
    assert_same_rows(turn_choices(make_df(spark, "turns", turns)), replay_turns(turns))


@pytest.mark.parametrize("task_rows", ["1000", "10"])
def test_turn_choices_with_null_keys_empty_hands_and_duplicates(spark, task_rows):
    moves = [
        (["B2", "G2", "SA"], ["B2"]),
        ([], None),
        (["Ph", "R5"], ["Ph"]),
        (["S3"], None),
        (["G2", "SA"], ["SA"]),
    ]
    keys = [(1, 0), (None, 0), (1, None), (None, None)]
    turns = [
        make_turn_row(n, n % 4, *move, *key)
        for key in keys
        for n, move in enumerate(moves)
    ]
    with settings(spark, {TASK_ROWS.key: task_rows}):
        assert_same_rows(
            turn_choices(make_df(spark, "turns", turns * 2 + turns[:10] * 3)),
            replay_turns(turns),
        )


def test_turns_are_shuffled_and_sorted_once(spark, sample_dir):
    plan = get_physical_plan(queries.turn_choices(spark, sample_dir))
    assert re.findall(r"^\(\d+\) (Scan|Exchange|Sort)\b", plan, re.MULTILINE) == [
        "Scan",
        "Exchange",
        "Sort",
    ]


def test_partition_count_scales_with_turn_count(spark):
    turns_df = make_df(
        spark,
        "turns",
        [make_turn_row(0, 0, ["B2"], None, game_id) for game_id in range(1000)],
    )
    with settings(spark, {TASK_ROWS.key: "40"}):
        partition_sizes = [
            n
            for _, n in turn_choices(turns_df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 80


@pytest.mark.parametrize(("copies", "thinned_first"), [(2, False), (50, True)])
def test_deduplicate_turns_drops_only_exact_duplicates(spark, copies, thinned_first):
    rows = [
        make_turn_row(turn, 0, ["B2"], played)
        for turn in (None, 0)
        for played in (None, [], ["B2"])
    ]
    turns_df = make_df(
        spark,
        "turns",
        rows * copies
        + [make_turn_row(0, 0, [], None, game_id) for game_id in (2, None)] * 2,
    )
    with settings(spark, {TASK_ROWS.key: "100"}):
        deduplicated_df = deduplicate_turns(
            turns_df, "cards_played", along=turn_sequences(turns_df)
        )
    assert ("HashAggregate" in get_physical_plan(deduplicated_df)) == thinned_first
    assert_same_rows(
        deduplicated_df, collect_dicts(deduplicate_turns(turns_df, "cards_played"))
    )


def test_output_counts_match_distinct_turns_and_hands(spark, input_dir):
    assert queries.turn_choices(spark, input_dir).count() == len(
        read_rows_by_key(input_dir, "turns", TURN_KEY)
    )
    n_hands = sum(row.hands for row in queries.fewest_plays(spark, input_dir).collect())
    assert n_hands == len(read_rows_by_key(input_dir, "rounds", SEAT_KEY))


def test_fewest_plays_match_brute_force(spark):
    rng = Random(9)
    pools = [
        [*(card for rank in ranks.split() for card in of_rank(rank)), "Ma", "Dr"]
        for ranks in ("2 3 4 5 6 7", "9 10 B D K A", "2 4 6", "5 6 8", "2 3 4 5")
    ]
    hands = [
        frozenset([*rng.sample(pools[n % 5], rng.randint(4, 10)), *["Ph"][: n % 2]])
        for n in range(600)
    ]
    hands += [
        frozenset([*of_rank("9"), "Ph", *of_rank("2")[:count]]) for count in range(5)
    ]
    assert compute_min_plays(spark, hands) == [
        reference_min_plays(hand) for hand in hands
    ]


def test_fewest_plays_of_very_large_hands(spark):
    suit_cards = DECK[:52]
    # Two runs of consecutive pairs cover all suit cards; without the sevens, each side of the gap needs two. Three
    # plays including the Mahjong cover at most 53 cards, so the full deck needs four plus the Dog and the Dragon.
    hands = [
        [],
        suit_cards,
        DECK,
        set(suit_cards) - set(of_rank("7")),
        suit_cards[:39],
        [*suit_cards[1:], "Ph"],
    ]
    assert compute_min_plays(spark, hands) == [0, 2, 6, 4, 2, 2]


def test_calls_by_fewest_plays(spark):
    straight = "Ma B2 G3 R4 Ph ?? B2".split()
    two_pairs = "B2 G2 B9 G9".split()
    rows = [
        make_seat_row(seat=0, start_cards=straight, gr_tichu=1, tichu=1),
        make_seat_row(seat=1, start_cards=straight, gr_tichu=1),
        make_seat_row(seat=2, start_cards=["Dr"], tichu=1),
        make_seat_row(seat=3, start_cards=two_pairs),
    ]
    assert sorted(
        fewest_plays(make_df(spark, "rounds", rows + rows[:1])).collect()
    ) == [
        (1, "grand", 2, 2 / 3, 1, 0.5),
        (1, "small", 1, 1 / 3, 0, 0.0),
        (2, "none", 1, 1.0, 0, 0.0),
    ]


def test_calls_by_fewest_plays_on_edge_case_rows(spark):
    rows = [
        make_seat_row(None, None, start_cards=["B2", "G2"]),
        make_seat_row(1, start_cards=["B2", "G2"], out_pos=None),
        make_seat_row(1, start_cards=["R2", "S2"], out_pos=None),
        make_seat_row(2, start_cards=["Ph", None], gr_tichu=None, tichu=1),
        make_seat_row(3, start_cards=[], gr_tichu=None, tichu=None),
    ]
    assert sorted(fewest_plays(make_df(spark, "rounds", rows * 2)).collect()) == [
        (0, "none", 1, 1.0, 1, 1.0),
        (1, "none", 3, 3 / 4, 1, 1 / 3),
        (1, "small", 1, 1 / 4, 1, 1.0),
    ]


def test_hands_are_shuffled_only_for_deduplication(spark, odd_dir):
    leading_keys = re.findall(
        r"hashpartitioning\((\w+)",
        get_physical_plan(queries.fewest_plays(spark, odd_dir)),
    )
    assert [key for key in leading_keys if key != "n_plays"] == ["game_id"]


def test_hands_with_same_rank_segments_are_solved_once(monkeypatch):
    def spy_solve(solver, hands, original_solve=division.MinPlaysSolver._solve):
        batch_sizes.append(len(hands))
        return original_solve(solver, hands)

    batch_sizes = []
    solver = division.MinPlaysSolver()
    monkeypatch.setattr(division.MinPlaysSolver, "_solve", spy_solve)
    hands = np.array(
        [
            list(map(int, hand))
            for hand in ("11211022000000", "00220000011211", "01022101121101")
        ]
    )
    assert [solver.fewest_plays(hands).tolist() for _ in range(2)] == [[3, 3, 6]] * 2
    assert batch_sizes == [1]


def test_pattern_cache_is_bounded_and_matches_uncached_results(monkeypatch):
    monkeypatch.setattr(division, "_MOST_PATTERNS", 500)
    rng = np.random.default_rng(3)
    solver = division.MinPlaysSolver()
    for _ in range(10):
        hands = rng.choice(5, (400, 14), p=[0.35, 0.35, 0.2, 0.07, 0.03])
        hands[np.arange(80), rng.integers(14, size=80)] = rng.choice(
            [5, division.FOUR_WITH_PHOENIX], 80
        )
        assert solver.fewest_plays(hands).tolist() == solver._solve(hands).tolist()
        assert len(solver._solved) <= 500 + len(hands)


def test_turn_choices_codegen_stays_below_jit_method_size_limit(spark, odd_dir, capsys):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        queries.turn_choices(spark, odd_dir).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    ]
    assert 0 < min(method_sizes) and max(method_sizes) < 7000
