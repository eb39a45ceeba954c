"""Detect games stored under multiple IDs by comparing their deals. Duplicate rows are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.cards import card_mask
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.functions.masks import card_set_key, set_number
from tricktally.operators.lookup import lookup_computed
from tricktally.operators.seats import pivot_complete_rounds
from tricktally.schemas import ROUND_KEY
from tricktally.sources.scratch import checkpoint

_DEAL_COLUMNS = ("gr_cards", "extra_cards")


def find_duplicate_deals(rounds: DataFrame) -> DataFrame:
    """Return rounds whose deal first occurred in another game, with the original and whether the players match.

    Candidates are selected using four numeric keys per deal, then compared by their exact card codes and player
    names. Each round is compared only with its deal's first occurrence, so the row count grows linearly rather than
    quadratically with the number of duplicates.
    """
    hands = with_columns(
        lookup_computed(
            rounds, _find_duplicate_candidates(rounds), ROUND_KEY, "left_semi"
        ),
        mask=card_mask(*_DEAL_COLUMNS),
    )
    deals = checkpoint(
        pivot_complete_rounds(
            hands, deal=card_set_key("mask", *_DEAL_COLUMNS), names="player"
        )
    )
    agg_exprs = to_aliased_columns(
        original="min(struct(game_id, round, names))", last_game="max(game_id)"
    )
    originals = (
        deals.groupBy("deal")
        .agg(*agg_exprs)
        .filter("last_game != original.game_id")
        .drop("last_game")
    )
    duplicates = lookup_computed(deals, originals, "deal", "inner").filter(
        "game_id != original.game_id"
    )
    return with_columns(
        duplicates,
        first_game_id="original.game_id",
        first_round="original.round",
        same_players="names = original.names",
    ).select(*ROUND_KEY, "first_game_id", "first_round", "same_players")


def _find_duplicate_candidates(rounds: DataFrame) -> DataFrame:
    """Return the keys of rounds whose four ``set_number`` values also occur in another game."""
    hands = with_columns(rounds, mask=card_mask(*_DEAL_COLUMNS))
    deals = checkpoint(
        pivot_complete_rounds(hands, deal=set_number("mask", *_DEAL_COLUMNS))
    )
    shared_deals = (
        deals.groupBy("deal")
        .agg(*to_aliased_columns(is_shared="min(game_id) != max(game_id)"))
        .filter("is_shared")
    )
    return lookup_computed(
        deals, shared_deals.select("deal"), "deal", "left_semi"
    ).select(*ROUND_KEY)
