"""Tests that estimates match brute-force results within their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from tests.support.made_up import make_seat_row
from tests.support.tables import (
    assert_same_rows,
    read_rows_by_key,
    make_df,
    read_rows,
    collect_dicts,
)
from tricktally.estimates import queries
from tricktally.estimates.resampling import sample_hands_by_stratum
from tricktally.estimates.similar_hands import similar_grand_hands
from tricktally.estimates.sketches import CUTOFF_PERCENTS, approx_common_plays
from tricktally.functions.cards import DECK
from tricktally.reports.queries import frequent_winning_sets
from tricktally.schemas import SEAT_KEY
from tricktally.sources.tables import load


def hands_by_group(data_dir: str) -> dict[tuple, dict[tuple, dict]]:
    """Return the deduplicated rows of the rounds table, grouped by rating stratum and call type."""
    elo_by_player = {
        row["player_id"]: row["elo"] for row in read_rows(data_dir, "ratings")
    }
    groups = defaultdict(dict)
    for key, row in sorted(read_rows_by_key(data_dir, "rounds", SEAT_KEY).items()):
        rating = elo_by_player.get(row["player"])
        stratum = (
            "unrated"
            if rating is None
            else ("low", "middle", "high")[(rating > 1437) + (rating >= 1574)]
        )
        groups[
            stratum, "grand" if row["gr_tichu"] else "small" if row["tichu"] else "none"
        ][key] = row
    return groups


def test_active_players(spark, input_dir):
    games = read_rows(input_dir, "games")
    estimates = queries.approx_active_players(spark, input_dir).collect()
    assert {row.split_no: row.n_rows for row in estimates} == Counter(
        game["split_no"] for game in games
    )
    for row in estimates:
        for suffix, min_split_no in (("", row.split_no), ("_so_far", -math.inf)):
            teams = [
                game[side] or []
                for game in games
                if min_split_no <= game["split_no"] <= row.split_no
                for side in ("winners", "losers")
            ]
            partnerships = {
                frozenset(team) for team in teams if len(team) == len(set(team)) == 2
            }
            assert row[f"players{suffix}"] == pytest.approx(
                len(set().union(*teams)), rel=0.03
            )
            assert row[f"partnerships{suffix}"] == pytest.approx(
                len(partnerships), rel=0.03
            )


def test_rating_cutoffs(spark, data_dir):
    elo_by_player = {
        row["player_id"]: row["elo"] for row in read_rows(data_dir, "ratings")
    }
    hand_ratings = [
        elo_by_player[row["player"]]
        for row in read_rows(data_dir, "rounds")
        if row["player"] in elo_by_player
    ]
    populations = {
        name: values
        for name, values in {
            "players": list(elo_by_player.values()),
            "hands": hand_ratings,
        }.items()
        if values
    }
    cutoffs = queries.approx_rating_cutoffs(spark, data_dir).collect()
    assert sorted(row[:2] for row in cutoffs) == sorted(
        (name, pct) for name in populations for pct in CUTOFF_PERCENTS
    )
    for row in cutoffs:
        values = populations[row.population]
        assert row.n_values == len(values) and row.elo in values
        assert (
            100 * sum(value < row.elo for value in values) / len(values)
            <= row.pct + 0.1
        )
        assert (
            100 * sum(value <= row.elo for value in values) / len(values)
            >= row.pct - 0.1
        )


def test_approx_common_plays_finds_heavy_hitters_in_long_tailed_data(spark):
    turns_df = spark.range(0, 30_000, numPartitions=3).selectExpr(
        "array(string(if(id % 1000 < 2, id % 1000, id))) AS cards_played"
    )
    expected = [{"play": play, "occurrences": 30, "n_plays": 30_000} for play in "01"]
    assert_same_rows(approx_common_plays(turns_df), expected)


def test_sample_is_balanced_and_weighted(spark, data_dir):
    groups = hands_by_group(data_dir)
    sample = queries.sample_hands_by_stratum(spark, data_dir).collect()
    assert len(sample) == sum(min(len(hands), 200) for hands in groups.values())
    for group, hands in groups.items():
        sampled = {
            row[:3]: row for row in sample if (row.stratum, row.call_type) == group
        }
        assert len(sampled) == min(len(hands), 200)
        assert all(
            (row.player, row.weight)
            == (hands[key]["player"], len(hands) / len(sampled))
            for key, row in sampled.items()
        )
        if len(hands) > 200:
            assert 70 <= len(sampled.keys() & list(hands)[: len(hands) // 2]) <= 130


def test_sample_does_not_depend_on_row_order(spark, odd_dir):
    rounds_df = load(spark, odd_dir, "rounds")
    ratings_df = load(spark, odd_dir, "ratings")
    sample = collect_dicts(sample_hands_by_stratum(rounds_df, ratings_df, size=5))
    assert_same_rows(
        sample_hands_by_stratum(rounds_df.repartition(5, "score"), ratings_df, size=5),
        sample,
    )


def test_bootstrap_approximates_clustered_standard_error(spark, data_dir):
    groups = hands_by_group(data_dir)
    rows = queries.bootstrap_call_success(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        hands = groups[row[:2]].values()
        win_rate = sum(hand["out_pos"] == 1 for hand in hands) / len(hands)
        residual_by_game = Counter()
        for hand in hands:
            residual_by_game[hand["game_id"]] += (hand["out_pos"] == 1) - win_rate
        assert (row.hands, row.n_games, row.win_rate) == (
            len(hands),
            len(residual_by_game),
            win_rate,
        )
        if row.n_games >= 100:
            assert row.std_error == pytest.approx(
                math.hypot(*residual_by_game.values()) / len(hands), rel=0.2
            )


def assert_best_matches(actual: list, rows: list[dict]) -> None:
    calls = {
        tuple(row[name] for name in SEAT_KEY): row for row in rows if row["gr_tichu"]
    }
    successes = {
        key: set(row["gr_cards"]) for key, row in calls.items() if row["out_pos"] == 1
    }
    assert sorted(row[:3] for row in actual) == sorted(calls.keys() - successes.keys())
    for row in actual:
        cards = set(calls[row[:3]]["gr_cards"])
        overlaps = {
            key: len(cards & other)
            for key, other in successes.items()
            if key[0] != row.game_id
        }
        if max(overlaps.values(), default=0) >= 5:
            assert row.shared_cards == overlaps[row[3:6]] == max(overlaps.values())
        else:
            assert row[3:] == (None,) * 4


def test_similar_hands_are_the_best_matches(spark, input_dir):
    assert_best_matches(
        queries.similar_grand_hands(spark, input_dir).collect(),
        read_rows(input_dir, "rounds"),
    )


def test_similar_hands_with_varying_sizes_and_unknown_card_codes(spark):
    rng = Random(4)
    codes = [*DECK[:22], "??", ""]
    rows = [
        make_seat_row(
            n // 8,
            n,
            gr_tichu=1,
            out_pos=rng.choice([1.0, 2.0, 2.0]),
            gr_cards=rng.sample(codes, size),
        )
        for n, size in enumerate(rng.choices([0, 5, 8, 8, 8, 9, 10, 11, 16], k=90))
    ]
    assert_best_matches(
        similar_grand_hands(make_df(spark, "rounds", rows)).collect(), rows
    )


def test_best_match_recall_is_high_for_many_oversized_hands(spark):
    rng = Random(5)
    hands = [set(rng.sample(DECK, rng.randint(11, 13))) for _ in range(2_000)]
    rows = [
        make_seat_row(n, gr_tichu=1, out_pos=1.0 + n % 2, gr_cards=sorted(hand))
        for n, hand in enumerate(hands)
    ]
    actual = similar_grand_hands(make_df(spark, "rounds", rows)).collect()
    matched = [row for row in actual if row.shared_cards]
    assert all(
        row.shared_cards == len(hands[row.game_id] & hands[row.match_game_id]) >= 5
        for row in matched
    )
    is_best_match = [
        row.shared_cards == max(len(hands[row.game_id] & other) for other in hands[::2])
        for row in matched
    ]
    assert len(actual) == 1_000 and sum(is_best_match) > 950


def test_frequent_itemsets_match_depth_first_search(spark, input_dir):
    hands = [
        row["start_cards"]
        for row in read_rows_by_key(input_dir, "rounds", SEAT_KEY).values()
        if row["out_pos"] == 1
    ]
    hand_ids_by_card = {
        card: {n for n, hand in enumerate(hands) if card in hand}
        for card in sorted(set().union(*hands))
    }

    def find_itemsets(prefix: list[str], candidate_ids: set[int]):
        for card in hand_ids_by_card:
            if not prefix or card > prefix[-1]:
                cards = [*prefix, card]
                matching_ids = candidate_ids & hand_ids_by_card[card]
                if len(matching_ids) >= 5 and 50 * len(matching_ids) >= len(hands):
                    yield {
                        "card_set": " ".join(cards),
                        "n_cards": len(cards),
                        "hands": len(matching_ids),
                        "support": len(matching_ids) / len(hands),
                    }
                    yield from find_itemsets(cards, matching_ids)

    assert_same_rows(
        frequent_winning_sets(spark, input_dir),
        list(find_itemsets([], set(range(len(hands))))),
    )
