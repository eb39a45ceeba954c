"""Sequential Elo computation in which each task holds at most one block of games.

Each game depends on its players' earlier games, and the house bot links nearly all games into one dependency chain, so
neither partitioning by player nor batching independent games gives any parallelism. Instead, each league's games are
split by exact rank into equal blocks of bounded size, and ratings are propagated between blocks in one of two ways.

The *sequential* strategy (``_relay``) runs in steps: the first block of every league in parallel, then the second, and
so on. A player's output rating is written once, keyed by the next block that contains the player. Each block is
computed once and ratings skip the blocks that do not need them, so compute and I/O are linear in the number of games.

For small inputs, where job startup dominates the cost, the *iterative* strategy (``_settle``) needs fewer jobs:

1. All blocks are replayed in parallel, each from an estimate of its players' input ratings.
2. A window per player propagates each block's output rating to the next block as the new estimate. Corrections from
   earlier blocks are propagated too, damped by how much the player's intervening games reduce an input error.
3. A block has *converged* while the new estimate matches the input it was computed from. Its result is reused, and each
   iteration (sweep) recomputes only the others, until every block's inputs match its predecessors' outputs.

This fixed point is the sequential result. Each iteration finalises one more block of every league, so the loop always
terminates. Because Elo errors decay, it usually converges in about thirty iterations regardless of the block count.
This is the parareal method of Lions, Maday and Turinici (2001) with a diagonal linear model as its coarse solver.
"""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tricktally import settings
from tricktally.functions.elo import K_FACTOR, winners_score
from tricktally.functions.expressions import with_columns, to_aliased_columns
from tricktally.games.results import filter_ratable_games
from tricktally.operators.blocks import split_into_even_blocks
from tricktally.rating import block
from tricktally.rating.block import INITIAL_STATE_COLUMNS, BlockState, replay_block
from tricktally.schemas import DOUBLE, INT, LONG, RATINGS, TEXT, build_schema
from tricktally.sources import files
from tricktally.sources.literals import empty
from tricktally.sources.scratch import (
    cached,
    checkpoint,
    checkpoint_with_metrics,
    get_scratch_dir,
    spill_files,
)

log = logging.getLogger(__name__)

# Pickle the block module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(block)

DELIVERY_ORDER = ("split_no", "game_id")
# Convergence tolerance between blocks, in rating points: about 100 times the rounding error of one update.
TOLERANCE = 2e-11
# Corrections are weighted by exp(cumulative damping); resetting at this interval prevents overflow.
_DAMPING_SPAN = 500
# Avoid processing an entire league in a single task.
_MIN_BLOCKS = 2
# Result fields per player and block. The iterative and sequential strategies each add their own.
_PLAYER_BLOCK_FIELDS = {
    "player_id": TEXT,
    "elo_in": DOUBLE,
    "elo_out": DOUBLE,
    "peak_elo": DOUBLE,
    "n_games": LONG,
}
_SWEEP_FIELDS = {**_PLAYER_BLOCK_FIELDS, "damping": DOUBLE}
_RELAY_FIELDS = {**_PLAYER_BLOCK_FIELDS, "games_before": LONG, "next_block": INT}


class Replay:
    """Compute Elo ratings by replaying ``games`` in ``order``.

    The sort key must be unique except for exact duplicates, each of which is applied. Games without two teams are
    skipped. Initial ratings come from ``saved`` (``player_id``, ``elo``) and default to 1500. Each combination of the
    ``league`` columns is rated independently, from its own saved ratings if ``saved`` has those columns. ``k_factor``
    is a number or a column name.
    """

    def __init__(
        self,
        games: DataFrame,
        order: Sequence[str] = DELIVERY_ORDER,
        saved: DataFrame | None = None,
        league: Sequence[str] = (),
        k_factor: float | str = K_FACTOR,
    ):
        spark = games.sparkSession
        self._league = list(league)
        self._order = list(order)
        elo_inputs = to_aliased_columns(
            names="concat(winners, losers)",
            n_winners="size(winners)",
            score=winners_score(),
            k=f"double({k_factor})",
        )
        ratable_games = filter_ratable_games(games).select(*league, *order, *elo_inputs)
        self.blocks, self.n_blocks = split_into_even_blocks(
            ratable_games, league, order, _blocks_per_league_sql(spark)
        )
        self.sweeps = 0
        saved = empty(spark, RATINGS) if saved is None else saved
        schedule, n_games = self._legs()
        self._stays = (
            self._relay(saved, schedule)
            if n_games > settings.ELO_SWEEP_GAMES.get(spark)
            else self._settle(saved)
        )

    def ratings(self) -> DataFrame:
        """Return the final ``elo``, ``peak_elo`` and ``n_games`` per league for each player with a rated game."""
        aggregates = to_aliased_columns(
            elo="max_by(elo_out, block)",
            peak_elo="max(peak_elo)",
            n_games="sum(n_games)",
        )
        return self._stays.groupBy(*self._league, "player_id").agg(*aggregates)

    def history(self) -> DataFrame:
        """Return the 1-based ``game_no``, order columns, ``elo_before`` and ``elo_after`` per rated game and player."""
        order_fields = {name: self.blocks.schema[name].dataType for name in self._order}
        fields = {
            "player_id": TEXT,
            "game_no": LONG,
            **order_fields,
            "elo_before": DOUBLE,
            "elo_after": DOUBLE,
        }
        return self._play(
            self.blocks, self._stays, BlockState.history, fields, each_batch=True
        ).drop("block")

    def forecasts(self) -> DataFrame:
        """Return the winners' actual ``score`` and pre-game ``expected`` score for each rated game."""
        fields = {"score": DOUBLE, "expected": DOUBLE}
        return self._play(
            self.blocks, self._stays, BlockState.forecasts, fields, each_batch=True
        ).drop("block")

    def _legs(self) -> tuple[list[list[int]], int]:
        """Return the block ids per step and the total game count. Step n holds the nth block of each league."""
        aggregates = to_aliased_columns(
            lowest="min(block)",
            n_blocks="coalesce(max(block) - min(block) + 1, 0)",
            n_games="count(*)",
        )
        leagues = self.blocks.groupBy(*self._league).agg(*aggregates).collect()
        n_steps = max((league.n_blocks for league in leagues), default=0)
        schedule = [
            [league.lowest + step for league in leagues if step < league.n_blocks]
            for step in range(n_steps)
        ]
        return schedule, sum(league.n_games for league in leagues)

    def _relay(self, saved: DataFrame, schedule: list[list[int]]) -> DataFrame:
        """Replay each block once from its predecessors' output ratings and return the results per player and block.

        All files are sorted by the block that reads their rows, so Parquet can skip the pages of other steps.
        """
        spark = self.blocks.sparkSession
        next_state_columns = "player_id", *to_aliased_columns(
            block="next_block", elo_in="elo_out", games_before="games_before + n_games"
        )
        with spill_files(spark, "elo") as spill, files.temporary_folder(
            spark, get_scratch_dir(spark), "elo"
        ) as temp_dir:
            games = spill(self.blocks)
            initial_state = routes = spill(
                self._routes(games, saved).sortWithinPartitions("block")
            )
            for step, block_ids in enumerate(schedule, 1):
                log.info("leg %d of %d: %d blocks", step, len(schedule), len(block_ids))
                step_results = self._play(
                    games,
                    initial_state,
                    BlockState.players,
                    _RELAY_FIELDS,
                    only=block_ids,
                )
                step_results.sortWithinPartitions("next_block").write.parquet(
                    temp_dir, mode="append"
                )
                block_results = spark.read.schema(step_results.schema).parquet(temp_dir)
                initial_state = routes.unionByName(
                    block_results.select(*next_state_columns), allowMissingColumns=True
                )
            return checkpoint(block_results)

    def _routes(self, games: DataFrame, saved: DataFrame) -> DataFrame:
        """Return each block's players with their ``next_block`` and, in their first block only, the saved rating."""
        player_window = Window.partitionBy(*self._league, "player_id").orderBy("block")
        is_first = F.lag("block").over(player_window).isNull()
        route_columns = to_aliased_columns(
            elo_in=F.when(is_first, F.col("elo_in")),
            next_block=F.lead("block").over(player_window),
        )
        return self._first_guess(games, saved).select(
            "block", "player_id", *route_columns
        )

    def _settle(self, saved: DataFrame) -> DataFrame:
        """Replay all blocks, iterate until they converge and return the results per player and block."""
        with cached(self.blocks) as games:
            block_results = self._play(
                games,
                self._first_guess(games, saved),
                BlockState.players,
                _SWEEP_FIELDS,
            )
            while True:
                propagated, metrics = checkpoint_with_metrics(
                    self._hand_over(block_results),
                    unsettled="collect_set(if(gap != 0 OR elo_guess != elo_handed, block, NULL))",
                    gap="max(abs(gap))",
                )
                # The iteration limit only matters for non-finite ratings.
                if not metrics["unsettled"] or self.sweeps == self.n_blocks - 1:
                    return propagated
                self.sweeps += 1
                progress = (
                    self.sweeps,
                    len(metrics["unsettled"]),
                    self.n_blocks,
                    metrics["gap"],
                )
                log.info("sweep %d over %d of %d blocks: largest gap %.3g", *progress)
                is_unconverged = F.expr(
                    f"block IN ({', '.join(map(str, metrics['unsettled']))})"
                )
                estimates = with_columns(propagated, elo_in="elo_guess")
                recomputed = self._play(
                    games,
                    estimates,
                    BlockState.players,
                    _SWEEP_FIELDS,
                    only=metrics["unsettled"],
                )
                block_results = recomputed.union(
                    propagated.filter(~is_unconverged).select(*recomputed.columns)
                )

    def _first_guess(self, games: DataFrame, saved: DataFrame) -> DataFrame:
        """Return one row per block and player, with the saved rating as ``elo_in`` (null if there is none)."""
        join_keys = [
            *(name for name in self._league if name in saved.columns),
            "player_id",
        ]
        block_players = games.select(
            *self._league, "block", F.explode("names").alias("player_id")
        ).distinct()
        return block_players.join(
            saved.groupBy(*join_keys).agg(*to_aliased_columns(elo_in="max(elo)")),
            join_keys,
            "left",
        )

    def _play(
        self,
        games: DataFrame,
        initial_state: DataFrame,
        extract_output: Callable[[BlockState], dict],
        fields: dict[str, DataType],
        only: Sequence[int] = (),
        each_batch: bool = False,
    ) -> DataFrame:
        """Replay all blocks, or those listed in ``only``, in parallel.

        ``extract_output`` is applied to each block's final state, or after every batch if ``each_batch`` is set.
        """
        keys = [*self._league, "block"]
        order = self._order

        def replay_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            states = replay_block(batches, order)
            for state in states if each_batch else deque(states, maxlen=1):
                result = pa.table(extract_output(state)).select(list(fields))
                for index, name in enumerate(keys):
                    result = result.add_column(
                        index, name, pa.repeat(state.games[name][0], len(result))
                    )
                yield from result.to_batches()

        schema = build_schema(
            {**{name: games.schema[name].dataType for name in keys}, **fields}
        ).toNullable()
        players = initial_state.select(
            "block",
            *(name for name in INITIAL_STATE_COLUMNS if name in initial_state.columns),
        )
        # Give player rows an empty names array, since Arrow takes quadratic time to write consecutive null lists.
        partitioned = self._by_block(
            games.unionByName(
                with_columns(players, names="array()"), allowMissingColumns=True
            ),
            only,
        )
        return partitioned.sortWithinPartitions(
            F.isnull("player_id"), *map(F.asc_nulls_last, order)
        ).mapInArrow(replay_partition, schema)

    def _by_block(self, df: DataFrame, only: Sequence[int]) -> DataFrame:
        """Repartition to one partition per block. Hash partitioning would give some several blocks and others none."""
        if not only:
            return df.repartitionById(max(self.n_blocks, 1), "block")
        block_ids_sql = ", ".join(map(str, only))
        partition_id = F.expr(f"int(array_position(array({block_ids_sql}), block)) - 1")
        return df.filter(f"block IN ({block_ids_sql})").repartitionById(
            len(only), partition_id
        )

    def _hand_over(self, block_results: DataFrame) -> DataFrame:
        """Propagate ratings between blocks and add the next input estimate as ``elo_guess``.

        A player's window has one row per block, regardless of the player's game count.
        """
        player_window = Window.partitionBy(*self._league, "player_id").orderBy("block")
        preceding_window = player_window.rowsBetween(Window.unboundedPreceding, -1)
        propagated = with_columns(
            block_results,
            elo_handed=F.coalesce(F.lag("elo_out").over(player_window), "elo_in"),
            games_before=F.coalesce(F.sum("n_games").over(preceding_window), F.lit(0)),
            damped=F.coalesce(F.sum("damping").over(preceding_window), F.lit(0.0)),
        )
        propagated = with_columns(
            propagated,
            gap=f"if(abs(elo_handed - elo_in) > {TOLERANCE}, elo_handed - elo_in, 0)",
            span=f"floor(damped / {_DAMPING_SPAN})",
            weight=f"exp(damped % {_DAMPING_SPAN})",
        )
        span_window = Window.partitionBy(*self._league, "player_id", "span").orderBy(
            "block"
        )
        corrections = F.expr("sum(gap * weight)").over(
            span_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        estimate = F.col("elo_handed") + F.coalesce(
            corrections / F.col("weight"), F.lit(0.0)
        )
        return with_columns(propagated, elo_guess=estimate).drop(
            "damped", "span", "weight"
        )


def _blocks_per_league_sql(spark: SparkSession) -> str:
    """Return SQL for the number of blocks a league of ``n_rows`` games needs to stay within the block size limit."""
    return (
        f"greatest(ceil(n_rows / {settings.ELO_BLOCK_GAMES.get(spark)}), {_MIN_BLOCKS})"
    )
