"""Replay one bounded block of consecutive games in order within a task, starting from the given ratings.

The task holds a small amount of state per player in the block. Games and their results are streamed in batches.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tricktally.functions.elo import ELO_SCALE, INITIAL_ELO

# Python raises OverflowError for a power of ten beyond the float range.
_MAX_EXPONENT = sys.float_info.max_10_exp
# Columns that may hold a player's state at the start of a block.
INITIAL_STATE_COLUMNS = (
    "player_id",
    "elo_in",
    "elo_handed",
    "games_before",
    "next_block",
)


class BlockState:
    """State of a block after its latest batch of ``games``. An *entry* is one name in one game, winners first.

    ``initial_state`` lists every player in the block. A player's state may be spread over several rows.
    """

    def __init__(self, initial_state: pa.Table, order: Sequence[str]):
        encoded_ids = pc.dictionary_encode(initial_state["player_id"].combine_chunks())
        self.order = order
        self.names = encoded_ids.dictionary
        self._place = {
            name: idx
            for idx, name in enumerate(self.names.to_numpy(zero_copy_only=False))
        }

        def get_initial_values(
            column: str, default: float | np.ndarray, dtype: type
        ) -> np.ndarray:
            values = np.full(len(self.names), default, dtype)
            if column in initial_state.column_names:
                not_null = initial_state[column].is_valid().to_numpy()
                values[encoded_ids.indices.to_numpy()[not_null]] = (
                    initial_state[column].drop_null().to_numpy()
                )
            return values

        self.elo_in = get_initial_values("elo_in", INITIAL_ELO, np.float64)
        self.elo_handed = get_initial_values("elo_handed", self.elo_in, np.float64)
        self.games_before = get_initial_values("games_before", 0, np.int64)
        self.next_block = get_initial_values("next_block", -1, np.int32)
        self.elo_out, self.peak_elo = self.elo_in.copy(), np.full_like(
            self.elo_in, -np.inf
        )
        self.n_games, self.damping = np.zeros_like(self.games_before), np.zeros_like(
            self.elo_in
        )

    def advance(self, games: pa.RecordBatch) -> None:
        """Apply the next batch of games. Players get batch-local indices, which ``present`` maps to block indices."""
        self.games = games
        entries = pc.dictionary_encode(pc.list_flatten(games["names"]))
        self.present = np.array(
            [
                self._place[name]
                for name in entries.dictionary.to_numpy(zero_copy_only=False)
            ]
        )
        self.entry_player = entries.indices.to_numpy()
        self.entry_game = np.repeat(
            np.arange(len(games)), pc.list_value_length(games["names"]).to_numpy()
        )
        self.bounds = np.searchsorted(self.entry_game, np.arange(len(games) + 1))
        self.elo_out[self.present], self.entry_elo, self.expected = self._play()

        self.curves = player, _, _, elo_after = self._curves()
        self.starts = np.searchsorted(player, np.arange(len(self.present)))
        self.earlier_games = self.n_games[self.present]
        self.n_games[self.present] += np.bincount(player)
        self.peak_elo[self.present] = np.maximum(
            self.peak_elo[self.present], np.maximum.reduceat(elo_after, self.starts)
        )
        self.damping[self.present] += self._damping()

    def _play(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply Elo updates sequentially. This loop cannot be vectorised because each game depends on earlier ones."""
        elo = self.elo_out[self.present].tolist()
        players = self.entry_player.tolist()
        offsets = self.bounds.tolist()
        columns = (
            self.games[name].to_numpy().tolist() for name in ("n_winners", "score", "k")
        )
        entry_elo, forecasts = [], []
        for start, end, n_winners, score, k in zip(offsets, offsets[1:], *columns):
            winners = players[start : start + n_winners]
            losers = players[start + n_winners : end]
            winners_total = losers_total = 0.0
            for player in winners:
                entry_elo.append(elo[player])
                winners_total += elo[player]
            for player in losers:
                entry_elo.append(elo[player])
                losers_total += elo[player]
            log_odds = (
                losers_total / len(losers) - winners_total / n_winners
            ) / ELO_SCALE
            expected = 1.0 / (1.0 + 10.0**log_odds) if log_odds < _MAX_EXPONENT else 0.0
            forecasts.append(expected)
            delta = k * (score - expected)
            for player in winners:
                elo[player] += delta
            for player in losers:
                elo[player] -= delta
        return np.array(elo), np.array(entry_elo), np.array(forecasts)

    def players(self) -> dict:
        """Return each player's initial, final and peak rating, game count and ``damping``.

        An error in the initial rating decays by a factor of about exp(-damping) by the end of the block.
        """
        return {
            "player_id": self.names,
            "elo_in": self.elo_in,
            "elo_out": self.elo_out,
            "peak_elo": self.peak_elo,
            "n_games": self.n_games,
            "damping": self.damping,
            "games_before": self.games_before,
            "next_block": self.next_block,
        }

    def history(self) -> dict:
        """Return each player's rating before and after each of their games in the batch."""
        player, game, elo_before, elo_after = self.curves
        block_game_no = (self.earlier_games - self.starts)[player] + np.arange(
            1, len(player) + 1
        )
        block_player_idx = self.present[player]
        return {
            "player_id": self.names.take(block_player_idx),
            "game_no": self.games_before[block_player_idx] + block_game_no,
            **{name: self.games[name].take(game) for name in self.order},
            "elo_before": np.where(
                block_game_no == 1, self.elo_handed[block_player_idx], elo_before
            ),
            "elo_after": elo_after,
        }

    def forecasts(self) -> dict:
        """Return the winners' actual and expected score for each game in the batch."""
        return {"score": self.games["score"], "expected": self.expected}

    def _damping(self) -> np.ndarray:
        game = self.entry_game
        loser_offset = (self.bounds[:-1] + self.games["n_winners"].to_numpy())[game]
        is_winner = np.arange(len(game)) < loser_offset
        team_size = np.where(
            is_winner,
            loser_offset - self.bounds[game],
            self.bounds[game + 1] - loser_offset,
        )
        slope = (
            self.games["k"].to_numpy()
            * self.expected
            * (1 - self.expected)
            * math.log(10)
            / ELO_SCALE
        )
        return np.bincount(self.entry_player, weights=slope[game] / team_size)

    def _curves(self) -> tuple[np.ndarray, ...]:
        """Return arrays of player, game, rating before and rating after, sorted and deduplicated by (player, game)."""
        sort_idx = np.argsort(self.entry_player, kind="stable")
        player = self.entry_player[sort_idx]
        game = self.entry_game[sort_idx]
        is_first_entry = np.r_[
            True, (player[1:] != player[:-1]) | (game[1:] != game[:-1])
        ]
        player = player[is_first_entry]
        game = game[is_first_entry]
        elo_before = self.entry_elo[sort_idx][is_first_entry]
        has_next_game = np.r_[player[1:] == player[:-1], False]
        return (
            player,
            game,
            elo_before,
            np.where(
                has_next_game,
                np.roll(elo_before, -1),
                self.elo_out[self.present[player]],
            ),
        )


def replay_block(
    batches: Iterable[pa.RecordBatch], order: Sequence[str]
) -> Iterator[BlockState]:
    """Yield the block state after each batch of sorted games. State rows (non-null ``player_id``) must come first."""
    state_batches, state = [], None
    for batch in batches:
        games = batch.slice(len(batch) - batch["player_id"].null_count)
        if state is None:
            columns = [
                name for name in INITIAL_STATE_COLUMNS if name in batch.schema.names
            ]
            state_batches.append(
                batch.select(columns).filter(batch["player_id"].is_valid())
            )
        if len(games):
            state = state or BlockState(pa.Table.from_batches(state_batches), order)
            state_batches.clear()
            state.advance(games)
            yield state
