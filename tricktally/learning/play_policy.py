"""Learn the play policy of high-rated players as a benchmark for other players' moves."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame

from tricktally.functions.cards import DRAGON, PHOENIX, card_mask
from tricktally.functions.expressions import (
    with_columns,
    to_aliased_columns,
    to_sql_literals,
)
from tricktally.functions.masks import holds_any, holds_bomb, longest_run, rank_masks
from tricktally.learning.classifier import feature_array_sql
from tricktally.operators.seats import deduplicate_turns
from tricktally.play.combinations import play_features, with_combination, with_value
from tricktally.play.tricks import TURN_FEATURES, turn_sequences, with_table_state
from tricktally.rating.saved import with_rating
from tricktally.schemas import TURN_KEY
from tricktally.sources.scratch import checkpoint_with_metrics

# A single is 'lowest_single' if the hand had no lower playable suit card.
ACTIONS = (
    "pass",
    "lowest_single",
    "single",
    "pair",
    "triple",
    "full_house",
    "straight",
    "steps",
    "bomb",
    "invalid",
)
TREE_DEPTH = 8
MIN_TURNS_PER_LEAF = 20


def learn_play_policy(turns: DataFrame, ratings: DataFrame) -> DataFrame:
    """Train a decision tree on the ``ACTIONS`` of high-rated players, and score all other players' turns with it.

    ``advised_action`` is the most likely action of a high-rated player in that state, ``p_advised`` is its probability,
    and ``p_action`` is the probability of the action taken. All three are null if no high-rated player has turns.
    """
    states, metrics = checkpoint_with_metrics(
        with_rating(_build_turn_features(turns), ratings),
        lessons="count_if(stratum = 'high')",
    )
    actions_sql = f"array({to_sql_literals(ACTIONS)})"
    states = with_columns(
        states,
        features=array_to_vector("features"),
        label=f"int(array_position({actions_sql}, action)) - 1",
    )
    scoring_states = states.filter("stratum != 'high'")
    if metrics["lessons"]:
        training_states = states.filter("stratum = 'high'").withMetadata(
            "label", {"ml_attr": {"type": "nominal", "num_vals": len(ACTIONS)}}
        )
        tree = DecisionTreeClassifier(
            maxDepth=TREE_DEPTH, minInstancesPerNode=MIN_TURNS_PER_LEAF, seed=1
        )
        scored = with_columns(
            tree.fit(training_states).transform(scoring_states),
            chances=vector_to_array("probability"),
        )
    else:
        scored = with_columns(
            scoring_states,
            chances="CAST(NULL AS array<double>)",
            prediction="double(NULL)",
        )
    return scored.select(
        *TURN_KEY,
        "seat",
        "player",
        "stratum",
        "action",
        *to_aliased_columns(
            advised_action=f"{actions_sql}[int(prediction)]",
            p_action="chances[label]",
            p_advised="chances[int(prediction)]",
        ),
    )


def _build_turn_features(turns: DataFrame) -> DataFrame:
    """Return each turn's ``action`` and the ``features`` known to the player beforehand: the hand and table state."""
    unique_turns = deduplicate_turns(
        turns,
        "seat",
        "player",
        hand=card_mask("cards"),
        **TURN_FEATURES,
        **play_features(),
    )
    classified_turns = with_value(with_combination(unique_turns)).select(
        *unique_turns.columns, "combination", "highest"
    )
    states = with_table_state(
        classified_turns, turn_sequences(turns), "n_cards", "highest"
    )
    states = with_columns(
        states,
        **rank_masks("hand", "ranks"),
        table_cards="if(leads, 0, previous.n_cards)",
        # A single Phoenix has no value of its own; default to 13, as it is usually played on a high card.
        table_value="if(leads, 1, greatest(coalesce(previous.highest, 13), 1))",
    )
    # Bitmasks of the ranks above the table value held once, twice and three times; bit 0 is the next rank up.
    states = with_columns(
        states,
        **{f"above_{n}": f"shiftright(ranks_{n}, table_value - 1)" for n in (1, 2, 3)},
    )
    features = {
        "table_cards": "table_cards",
        "table_value": "table_value",
        "partner_on_top": "NOT leads AND previous.seat % 2 = seat % 2",
        "answers": "bit_count(get(array(above_1, above_2, above_3), table_cards - 1))",
        "hand_size": "bit_count(hand)",
        "pairs": "bit_count(above_2)",
        "triples": "bit_count(above_3)",
        "lowest_is_paired": "above_1 & -above_1 & above_2 != 0",
        "longest_run": longest_run("ranks_1"),
        "bomb": holds_bomb("hand"),
        "phoenix": holds_any("hand", PHOENIX),
        "dragon": holds_any("hand", DRAGON),
        "partner_out": "is_out[(seat + 2) % 4]",
    }
    skipped_lower = "above_1 & (shiftleft(1, greatest(coalesce(highest, 15) - table_value - 1, 0)) - 1) != 0"
    action_sql = f"if(combination = 'single' AND NOT {skipped_lower}, 'lowest_single', coalesce(combination, 'pass'))"
    return states.select(
        *TURN_KEY,
        "seat",
        "player",
        *to_aliased_columns(action=action_sql, features=feature_array_sql(features)),
    )
