"""Similarity join that matches each failed Grand call to the successful call with the most similar hand.

Two hands share at least k cards if and only if they have a common k-card subset, and an eight-card hand has only 93
subsets of five or more cards. Candidates are therefore generated by an equi-join on subsets and then scored by exact
overlap. The join runs on distinct hands and keeps only the first and last successful call of each group: if any call
in the group is from a different game, one of these two is. This keeps the cost linear in the number of hands,
regardless of how similar they are.

Subsets are generated from *signatures* of at most eight cards. A valid hand is its own single signature, so matches
among valid hands are always optimal. A malformed, oversized hand gets one signature for each of several permutations
of the deck: its first eight cards in that order (bottom-k MinHash). Similar hands get similar signatures, so an
optimal match is very likely but not guaranteed.

Duplicate rows are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.cards import DECK, LIST_SIZES, card_mask
from tricktally.functions.expressions import (
    with_columns,
    to_aliased_columns,
    to_sql_literals,
)
from tricktally.operators.lookup import lookup_computed
from tricktally.operators.parallelism import shuffle_partitions
from tricktally.operators.seats import deduplicate_seats
from tricktally.schemas import SEAT_KEY
from tricktally.sources.scratch import checkpoint

MIN_SHARED_CARDS = 5

_VIEW_CARDS = LIST_SIZES["gr_cards"]
_SHUFFLES_PER_EXTRA_CARD = 24
_FIRST_LAST_AGGS = {"first": "min(first)", "last": "max(last)"}


def similar_grand_hands(
    rounds: DataFrame, min_shared: int = MIN_SHARED_CARDS
) -> DataFrame:
    """Return each failed Grand call with the closest successful call from another game, if any meets ``min_shared``."""
    grand_calls = rounds.filter("gr_tichu = 1")
    calls = checkpoint(
        deduplicate_seats(
            grand_calls, won="out_pos = 1", hand="sort_array(array_distinct(gr_cards))"
        )
    )
    success_key = "if(won, struct(game_id, round, seat), NULL)"
    hands = calls.groupBy("hand").agg(
        *to_aliased_columns(
            first=f"min({success_key})",
            last=f"max({success_key})",
            failed="any(NOT won)",
        )
    )
    hands = with_columns(
        hands.repartition(shuffle_partitions(rounds.sparkSession), "hand"),
        hand_no="monotonically_increasing_id()",
        mask=card_mask("hand"),
        foreign=f"filter(hand, card -> card NOT IN ({to_sql_literals(DECK)}))",
    )
    hands = checkpoint(hands)

    # For each hand, collect one entry per distinct shared-card count.
    matches_by_overlap = (
        _find_candidates(hands, min_shared)
        .filter(f"shared >= {min_shared}")
        .groupBy("hand", "shared")
        .agg(*to_aliased_columns(**_FIRST_LAST_AGGS))
        .groupBy("hand")
        .agg(*to_aliased_columns(levels="collect_list(struct(shared, first, last))"))
    )
    failed_calls = with_columns(
        lookup_computed(calls.filter("NOT won"), matches_by_overlap, "hand"),
        best="array_max(filter(levels, level -> level.first.game_id != game_id OR level.last.game_id != game_id))",
    )
    return with_columns(
        failed_calls, match="if(best.first.game_id != game_id, best.first, best.last)"
    ).select(
        *SEAT_KEY,
        *to_aliased_columns(
            **{f"match_{name}": f"match.{name}" for name in SEAT_KEY},
            shared_cards="best.shared",
        ),
    )


def _find_candidates(hands: DataFrame, min_shared: int) -> DataFrame:
    """Return candidates per failed ``hand``, with their ``first`` and ``last`` success and ``shared`` card count."""
    successful_hands = hands.filter("first IS NOT NULL")
    failed_hands = hands.filter("failed")
    representative_aggs = to_aliased_columns(
        earliest="min_by(hand_no, first)", latest="max_by(hand_no, last)"
    )
    subset_index = (
        _explode_subsets(successful_hands, min_shared)
        .groupBy("subset")
        .agg(*representative_aggs)
    )
    subset_matches = (
        _explode_subsets(failed_hands, min_shared)
        .select("hand_no", "subset")
        .distinct()
        .join(subset_index, "subset")
    )
    candidate_pairs = subset_matches.selectExpr(
        "hand_no", "explode(array(earliest, latest)) AS other_no"
    ).distinct()
    success_lookup = successful_hands.selectExpr(
        "hand_no AS other_no", "struct(mask, foreign) AS other", "first", "last"
    )
    joined = lookup_computed(
        checkpoint(candidate_pairs), success_lookup, "other_no"
    ).join(failed_hands.drop("first", "last"), "hand_no")
    return with_columns(
        joined,
        shared="bit_count(mask & other.mask) + size(array_intersect(foreign, other.foreign))",
    )


def _explode_subsets(hands: DataFrame, min_shared: int) -> DataFrame:
    """Return one row per hand, signature and subset. The ``subset`` join key is the XOR of its card hashes."""
    permuted_hand = "sort_array(transform(hand, card -> struct(xxhash64(shuffle, card) AS place, xxhash64(card) AS code)))"
    seeds = f"sequence(0, {_SHUFFLES_PER_EXTRA_CARD} * greatest(size(hand) - {_VIEW_CARDS}, 0))"
    signatures = f"array_distinct(transform({seeds}, shuffle -> sort_array(slice({permuted_hand}.code, 1, {_VIEW_CARDS}))))"
    subset_masks = ", ".join(
        str(mask) for mask in range(1 << _VIEW_CARDS) if mask.bit_count() >= min_shared
    )
    exploded = with_columns(
        with_columns(hands, codes=f"explode({signatures})"),
        choice=f"explode(array({subset_masks}))",
    )
    subset_hash = " ^ ".join(
        f"if(choice & {1 << index} = 0, 0, get(codes, {index}))"
        for index in range(_VIEW_CARDS)
    )
    return with_columns(
        exploded.filter("choice < shiftleft(1, size(codes))"), subset=subset_hash
    )
