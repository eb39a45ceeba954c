"""Count the legal plays at each turn and compare the chosen play with them. Duplicate rows are ignored.

A hand can allow thousands of card sets, but they fall into a few *shapes*: a combination, a length and a value. Each
turn is joined to the candidate shapes that could follow the current play and whose values are in the hand. The card
sets of each shape are then counted from the hand's bitmask.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tricktally.functions.cards import (
    DOG,
    DRAGON,
    MAHJONG,
    PHOENIX,
    RANKS,
    SHORTEST_STRAIGHT,
    SUITS,
    card_mask,
)
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.functions.masks import ALL_RANKS, holds_any, holds_bomb, rank_masks
from tricktally.operators.seats import deduplicate_turns
from tricktally.play.combinations import ACE_VALUE, DRAGON_VALUE, play_features
from tricktally.play.top_play import OWN_PLAY, TOP_PLAY, beats, with_top_play
from tricktally.play.tricks import TURN_FEATURES, turn_sequences
from tricktally.schemas import INT, LONG, TEXT, TURN_KEY, build_schema
from tricktally.sources.literals import create_local_dataframe

# ``run`` is a bitmask of the values the shape requires, and ``top`` is its own value, null for a single Phoenix.
# ``answers`` is the join key: 'lead', 'bomb' for any trick, or the combination and length of the play to beat.
# ``needs`` repeats ``run`` in one bit layer per card of a value, and ``gaps`` is how many bits the Phoenix may fill.
_SHAPE_SCHEMA = build_schema(
    {
        "answers": TEXT,
        "shape": TEXT,
        "length": INT,
        "top": INT,
        "run": INT,
        "needs": LONG,
        "gaps": INT,
    }
)
_LAYER_BITS = 16
_MULTIPLICITIES = (1, 2, 3, 4)


def turn_choices(turns: DataFrame) -> DataFrame:
    """Return each turn's number of legal card sets, the number of bombs among them, and its ``decision``.

    ``decision`` is unknown (the top play is invalid), forced_pass, chosen_pass, illegal, cheapest (beats no other
    option) or costlier. Wishes and turn order are ignored, and the Phoenix takes its highest possible value.
    """
    sequences = turn_sequences(turns)
    features_df = deduplicate_turns(
        turns,
        "seat",
        along=sequences,
        hand=card_mask("cards"),
        **play_features(),
        **TURN_FEATURES,
    )
    state_df = with_columns(
        with_top_play(features_df, sequences),
        is_known="leads OR previous.combination != 'invalid'",
    )

    option_cols = "shape", "length", "worth"
    is_option = f"combination != 'invalid' AND played & ~hand = 0 AND (leads OR {beats(OWN_PLAY, TOP_PLAY)})"
    candidates_df = with_columns(
        _join_candidate_shapes(with_columns(state_df, is_option=is_option)),
        worth="coalesce(top, phoenix_value)",
    )
    # Spark compiles each aggregate to its own method. As a column, this would enlarge the whole-stage codegen method.
    set_count_sql = (
        f"if(leads OR {beats(option_cols, TOP_PLAY)}, {_card_set_count_sql()}, 0)"
    )
    by_turn = _with_shared_terms(candidates_df).groupBy(
        *TURN_KEY, "leads", "is_known", "is_play", "is_option"
    )
    counts_df = by_turn.agg(
        *to_aliased_columns(
            sets=f"coalesce(sum({set_count_sql}), 0)",
            bombs=f"sum(if(shape = 'bomb', {set_count_sql}, 0))",
            cheaper=f"sum(if({beats(OWN_PLAY, option_cols)}, {set_count_sql}, 0))",
        )
    )
    decision = """CASE WHEN NOT is_known THEN 'unknown'
                       WHEN NOT is_play THEN if(sets = 0, 'forced_pass', 'chosen_pass')
                       WHEN NOT is_option THEN 'illegal'
                       ELSE if(cheaper = 0, 'cheapest', 'costlier') END"""
    result_cols = to_aliased_columns(
        n_options="if(is_known, sets, NULL)",
        n_bombs="if(is_known, bombs, NULL)",
        decision=decision,
    )
    return counts_df.select(*TURN_KEY, "leads", *result_cols)


def _join_candidate_shapes(turns_df: DataFrame) -> DataFrame:
    """Left join each turn to its candidate shapes and add ``held_n``, a bitmask of the values held at least n times."""
    held_masks = {
        name: f"shiftleft({rank_mask}, 2)"
        for name, rank_mask in rank_masks("hand", "held").items()
    }
    for card, value in ((DOG, 0), (MAHJONG, 1), (DRAGON, DRAGON_VALUE)):
        held_masks["held_1"] += f" | shiftleft(int({holds_any('hand', card)}), {value})"
    base_key = "if(leads, 'lead', previous.combination || previous.n_cards)"
    join_keys = f"explode(if({holds_bomb('hand')}, array({base_key}, 'bomb'), array({base_key})))"
    layers = " | ".join(
        f"shiftleft(bigint(held_{n}), {(n - 1) * _LAYER_BITS})" for n in _MULTIPLICITIES
    )
    hands_df = with_columns(
        with_columns(
            turns_df, phoenix=f"int({holds_any('hand', PHOENIX)})", **held_masks
        ),
        layers=layers,
    )
    rows = [
        (key, shape, length, top, run_mask, *_needs(shape, length, run_mask))
        for key, shape, length, top, run_mask in _generate_shapes()
    ]
    shapes_df = create_local_dataframe(turns_df.sparkSession, rows, _SHAPE_SCHEMA)
    join_condition = F.expr(
        "facing = answers AND (bit_count(needs & ~layers) <= (phoenix & gaps)) IS NOT FALSE"
    )
    return with_columns(hands_df, facing=join_keys).join(
        F.broadcast(shapes_df), join_condition, "left"
    )


def _needs(shape: str, length: int, run_mask: int) -> tuple[int, int]:
    """Return a shape's ``needs`` and ``gaps``. For a full house they describe only the triple."""
    cards_per_value = (
        3 if shape == "full_house" else length // max(run_mask.bit_count(), 1)
    )
    return sum(
        run_mask << layer * _LAYER_BITS for layer in range(cards_per_value)
    ), int(shape not in ("single", "bomb"))


def _generate_shapes() -> Iterator[tuple]:
    def build_runs(
        shape: str, cards_per_value: int, spans: range | list[int], min_value: int = 2
    ) -> list[tuple]:
        return [
            (shape, cards_per_value * span, start + span - 1, (1 << span) - 1 << start)
            for span in spans
            for start in range(min_value, ACE_VALUE - span + 2)
        ]

    straight_lengths = range(SHORTEST_STRAIGHT, ACE_VALUE + 1)
    singles = [
        *build_runs("single", 1, [1], 0),
        ("single", 1, DRAGON_VALUE, 1 << DRAGON_VALUE),
        ("single", 1, None, 0),
    ]
    n_of_a_kind = (
        build_runs("pair", 2, [1])
        + build_runs("triple", 3, [1])
        + build_runs("full_house", 5, [1])
    )
    for shape in (
        singles
        + n_of_a_kind
        + build_runs("straight", 1, straight_lengths, 1)
        + build_runs("steps", 2, range(2, ACE_VALUE))
    ):
        yield "lead", *shape
        yield f"{shape[0]}{shape[1]}", *shape
    for shape in build_runs("bomb", 4, [1]) + build_runs("bomb", 1, straight_lengths):
        yield "bomb", *shape


def _with_shared_terms(candidates_df: DataFrame) -> DataFrame:
    """Add the shapes' common subexpressions as columns. Inlining them makes a method too large for the JVM to compile.

    ``run_n`` counts the run's values that are held at least n times. ``ones``, ``twos`` and ``threes`` count the ways
    to choose that many cards of one of its values, and ``flushes`` counts the suits in which the whole run is held.
    """
    suit_masks = (
        f"shiftleft(shiftright(hand, {suit * len(RANKS)}) & {ALL_RANKS}, 2)"
        for suit in range(len(SUITS))
    )
    candidates_df = with_columns(
        candidates_df,
        **{f"run_{n}": f"double(bit_count(run & held_{n}))" for n in _MULTIPLICITIES},
    )
    return with_columns(
        candidates_df,
        ones="run_1 + run_2 + run_3 + run_4",
        twos="run_2 + 2 * run_3 + 3 * run_4",
        threes="run_3 + 3 * run_4",
        flushes=" + ".join(
            f"double(run & ~{suit_mask} = 0)" for suit_mask in suit_masks
        ),
        # A Phoenix at the low end of a straight counts as the top card instead, unless the straight ends in an ace.
        open_to_phoenix=f"if(top = {ACE_VALUE}, run & ~2, run & shiftleft(run, 1))",
    )


def _card_set_count_sql() -> str:
    """Build SQL that counts the hand's card sets of the joined shape, with the Phoenix at its highest possible value.

    Assumes the join kept only shapes missing at most one card, which the Phoenix can replace.
    """

    def build_sum_sql(mask: str, *weights: float) -> str:
        """Build a weighted sum over the values in ``mask``, with one weight for holding exactly 1, 2, 3 or 4 cards."""
        deltas = (
            weight - prev_weight for weight, prev_weight in zip(weights, (0, *weights))
        )
        terms = (
            f"{delta!r}D * bit_count({mask} & held_{n})"
            for delta, n in zip(deltas, _MULTIPLICITIES)
            if delta
        )
        return f"({' + '.join(terms)})"

    # Binomial coefficients C(n, 1) and C(n, 2) for n = 1 to 4 cards held of a value.
    choose_one = (1, 2, 3, 4)
    choose_two = (0, 1, 3, 6)
    ranks_mask = f"{ALL_RANKS << 2}"
    lower_ranks_mask = f"{ALL_RANKS << 2} & (run - 1)"
    other_pairs = f"({build_sum_sql(ranks_mask, *choose_two)} - twos + phoenix * ({build_sum_sql(ranks_mask, *choose_one)} - ones))"
    one_of_each = "pow(2, run_2 - run_3) * pow(3, run_3 - run_4) * pow(4, run_4)"
    two_of_each = "pow(3, run_3 - run_4) * pow(6, run_4)"
    return f"""bigint(rint(CASE shape
        WHEN 'single' THEN if(top IS NULL, phoenix, ones)
        WHEN 'pair' THEN twos + phoenix * ones
        WHEN 'triple' THEN threes + phoenix * twos
        WHEN 'full_house' THEN threes * {other_pairs} + phoenix * twos * {build_sum_sql(lower_ranks_mask, *choose_two)}
        WHEN 'straight' THEN {one_of_each} * CASE
            WHEN run & ~held_1 & ~open_to_phoenix != 0 THEN 0
            WHEN run_1 < length THEN 1
            ELSE 1 + phoenix * {build_sum_sql("open_to_phoenix", 1, 1 / 2, 1 / 3, 1 / 4)} END - flushes
        WHEN 'steps' THEN {two_of_each} * if(run_2 < run_1, 1, 1 + phoenix * {build_sum_sql("run", 0, 2 / 1, 3 / 3, 4 / 6)})
        WHEN 'bomb' THEN if(length = 4, run_4, flushes) END))"""
