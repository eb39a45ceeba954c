"""Detect accounts that appear to collude with an opponent.

Two tests run for each player (the *donor*) and opponent (the *beneficiary*): whether the donor loses to this opponent
more than expected, and whether the donor passes this opponent more top cards than expected. Both baselines adjust for
the players' other games, so being weak, careless or underrated is not enough to be flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tricktally.functions.cards import TOP6
from tricktally.functions.expressions import (
    with_columns,
    to_aliased_columns,
    to_sql_literals,
)
from tricktally.functions.statistics import hoeffding_surprisal
from tricktally.operators.discoveries import with_q_value
from tricktally.operators.graph import connected_components
from tricktally.operators.lookup import lookup
from tricktally.operators.parallelism import tasks_for
from tricktally.operators.seats import pivot_by_round, explode_seats
from tricktally.rating.saved import team_scores
from tricktally.sources.scratch import checkpoint, checkpoint_with_metrics

# False discovery rate thresholds for suspect pairs and for all flagged pairs.
SUSPECT_Q_VALUE = 0.01
WATCH_Q_VALUE = 0.25
# Smoothing priors: a player's own history gets 50% weight at this many other games or card passes.
_PRIOR_GAMES = 40
_PRIOR_GIVES = 200
# Lower bound on the probability of a game result.
_MIN_PROBABILITY = 0.02
# Number of (player, opponent) pairs per standard game and per seat in a round.
_MEETINGS_PER_GAME, _MEETINGS_PER_SEAT = 8, 2

_EVIDENCE_COLUMNS = (
    "n_games",
    "points_lost",
    "expected_lost",
    "gives",
    "top_gives",
    "expected_top_gives",
    "p_value",
)


def collusion_suspects(
    rounds: DataFrame, games: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return one row per flagged (donor, beneficiary) pair, with its evidence and ``level`` ('suspect' or 'watch').

    Suspect pairs that share an account form a ring, identified by its first account; 'watch' pairs have no ring.
    ``p_value`` applies to a single pair. Levels are based on ``q_value``, which corrects for multiple testing, so
    false positives do not grow with the number of honest players.
    """
    flagged = with_q_value(opponent_evidence(rounds, games, ratings)).filter(
        f"q_value <= {WATCH_Q_VALUE}D"
    )
    flagged = checkpoint(
        with_columns(
            flagged, level=f"if(q_value <= {SUSPECT_Q_VALUE}D, 'suspect', 'watch')"
        )
    )
    rings = connected_components(
        flagged.filter("level = 'suspect'").selectExpr(
            "donor AS src", "beneficiary AS dst"
        )
    )
    members = rings.select(
        *to_aliased_columns(
            donor="node", level="'suspect'", ring_id="component", ring_size="size"
        )
    )
    with_rings = lookup(flagged, members, ["donor", "level"])
    return with_rings.select(
        "ring_id",
        "ring_size",
        "donor",
        "beneficiary",
        "level",
        *_EVIDENCE_COLUMNS,
        "q_value",
    )


def opponent_evidence(
    rounds: DataFrame, games: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Return actual and expected points lost and top cards passed, with a ``p_value``, per player and opponent."""
    interactions = _results_by_opponent(games, ratings).unionByName(
        _cards_given_to_opponents(rounds), allowMissingColumns=True
    )
    sum_exprs = to_aliased_columns(
        **{name: f"coalesce(sum({name}), 0)" for name in interactions.columns[2:]}
    )
    # Most pairs meet rarely, so map-side aggregation would build large hash tables and barely reduce the shuffle.
    n_interactions = (
        _MEETINGS_PER_GAME * games.count() + _MEETINGS_PER_SEAT * rounds.count()
    )
    by_pair = interactions.repartition(
        tasks_for(games.sparkSession, n_interactions), "donor", "beneficiary"
    )
    pairs, metrics = checkpoint_with_metrics(
        by_pair.groupBy("donor", "beneficiary").agg(*sum_exprs),
        top_share="(coalesce(sum(top_gives), 0) + 1) / (coalesce(sum(gives), 0) + 2)",
    )
    player_totals = checkpoint(
        pairs.groupBy("donor").agg(
            *to_aliased_columns(
                games="sum(game_part)",
                surplus="sum(surplus_part)",
                gives="sum(gives)",
                top_gives="sum(top_gives)",
            )
        )
    )
    for role in ("donor", "beneficiary"):
        pairs = lookup(
            pairs,
            player_totals.toDF(
                role, *(f"{role}_{name}" for name in player_totals.columns[1:])
            ),
            role,
        )

    # Per-game donor losses and beneficiary wins beyond what the ratings predict, excluding their head-to-head games.
    excess_loss = "(points_lost - expected_lost)"
    baseline_adjustment = f"""(donor_surplus - {excess_loss}) / (donor_games - n_games + {_PRIOR_GAMES})
               + (-beneficiary_surplus - {excess_loss}) / (beneficiary_games - n_games + {_PRIOR_GAMES})"""
    pairs = with_columns(
        pairs,
        expected_lost=f"""least(greatest(expected_lost + n_games * ({baseline_adjustment}), n_games * {_MIN_PROBABILITY}D),
                                n_games * {1 - _MIN_PROBABILITY}D)""",
        expected_top_gives=f"""gives * (donor_top_gives - top_gives + {_PRIOR_GIVES * metrics["top_share"]!r}D)
                               / (donor_gives - gives + {_PRIOR_GIVES})""",
    )
    total_surprisal = hoeffding_surprisal(
        "points_lost", "expected_lost", "n_games"
    ) + hoeffding_surprisal("top_gives", "expected_top_gives", "gives")
    # Combine the two p-values using Fisher's method.
    scored = with_columns(
        with_columns(pairs, surprise=total_surprisal),
        p_value="(1 + surprise) * exp(-surprise)",
    )
    return scored.select("donor", "beneficiary", *_EVIDENCE_COLUMNS)


def _results_by_opponent(games: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per game, player and opponent. The ``_part`` columns divide each game evenly among opponents."""
    teams = with_columns(
        team_scores(games, ratings),
        names="array_except(names, opponents)",
        opponents="array_except(opponents, names)",
    )
    pairs = teams.selectExpr("*", "explode(names) AS donor").selectExpr(
        "*", "explode(opponents) AS beneficiary"
    )
    return pairs.select(
        "donor",
        "beneficiary",
        *to_aliased_columns(
            n_games="1",
            points_lost="1 - actual",
            expected_lost="1 - expected",
            game_part="1 / size(opponents)",
            surplus_part="(expected - actual) / size(opponents)",
        ),
    )


def _cards_given_to_opponents(rounds: DataFrame) -> DataFrame:
    """Return one row per card passed to an opponent."""
    top_card_flags = {
        f"top_{side}": f"int(deal_{side} IN ({to_sql_literals(TOP6)}))"
        for side in ("left", "right")
    }
    card_passes = explode_seats(
        pivot_by_round(rounds, "player", **top_card_flags)
    ).selectExpr(
        "player[seat] AS donor",
        """stack(2, player[(seat + 1) % 4], top_left[seat], player[(seat + 3) % 4], top_right[seat])
           AS (beneficiary, top_gives)""",
        "1 AS gives",
    )
    return card_passes.filter("donor != beneficiary")
