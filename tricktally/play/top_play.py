"""Track the top play of the trick at each turn and compare plays against it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tricktally.functions.cards import PHOENIX
from tricktally.functions.expressions import with_columns
from tricktally.functions.masks import mask_of
from tricktally.operators.sequences import Sequences
from tricktally.play.combinations import ACE_VALUE, with_combination, with_value
from tricktally.play.tricks import with_table_state

OWN_PLAY = ("combination", "n_cards", "value")
TOP_PLAY = ("previous.combination", "previous.n_cards", "to_beat")


def beats(play_cols: Sequence[str], other_cols: Sequence[str]) -> str:
    """Build a SQL predicate for whether one valid play beats another.

    Each play is given as its (combination, length, value) columns.
    """
    (kind, length, value), (other_kind, other_length, other_value) = (
        play_cols,
        other_cols,
    )
    return f"""if({kind} = {other_kind} AND {length} = {other_length},
                  {value} > {other_value},
                  {kind} = 'bomb' AND ({other_kind} != 'bomb' OR {length} > {other_length}))"""


def with_top_play(turns: DataFrame, sequences: Sequences) -> DataFrame:
    """Add the ``with_table_state`` columns plus ``combination``, ``value``, ``to_beat`` and ``phoenix_value``.

    In a combination, the Phoenix takes the highest possible value. As a single, it is worth 0.5 more than the single
    it is played on.
    """
    table_state = with_table_state(
        with_value(with_combination(turns)),
        sequences,
        "combination",
        "n_cards",
        "played",
    )
    follows_single = "NOT leads AND previous.combination = 'single'"
    table_state = with_columns(
        table_state, adds_half=f"played <=> {mask_of([PHOENIX])}L AND {follows_single}"
    )
    table_state = sequences.scan(table_state, sums={"halves": "int(adds_half)"})
    base_value = "if(is_play AND NOT adds_half, struct(coalesce(highest, 1.5D) AS value, halves), NULL)"
    table_state = with_columns(
        sequences.scan(table_state, latest={"own": base_value}),
        to_beat=f"if(halves = own.halves, own.value, least(own.value + (halves - own.halves) / 2, {ACE_VALUE}.5D))",
    )
    table_state = with_columns(
        table_state,
        phoenix_value=f"if({follows_single}, least(to_beat + 0.5D, {ACE_VALUE}.5D), 1.5D)",
    )
    return with_columns(table_state, value="coalesce(highest, phoenix_value)")
