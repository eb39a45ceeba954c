"""Sequential Elo reference implementation, used to validate the block-parallel replay."""

from __future__ import annotations

from collections import Counter
from statistics import fmean


class ReferenceElo:
    def __init__(
        self,
        games: list[dict],
        saved: list[dict] = (),
        order=("split_no", "game_id"),
        k=32,
    ):
        self.elo = {row["player_id"]: row["elo"] for row in saved}
        self.n_games = Counter()
        self.history, self.forecasts = [], []
        for game in sorted(games, key=lambda game: [game[column] for column in order]):
            if game["winners"] and game["losers"]:
                self._apply(game, order, k)

    def _apply(self, game: dict, order, k: float) -> None:
        weights = Counter(game["winners"])
        weights.subtract(game["losers"])
        elo_before = {
            player_id: self.elo.get(player_id, 1500.0) for player_id in weights
        }
        winner_strength, loser_strength = (
            10 ** (fmean(map(elo_before.get, game[side])) / 400)
            for side in ("winners", "losers")
        )
        score = 1 - game["draw"] / 2
        expected_score = winner_strength / (winner_strength + loser_strength)
        self.forecasts.append((score, expected_score))
        self.n_games.update(elo_before.keys())
        for player_id, weight in weights.items():
            self.elo[player_id] = elo_before[player_id] + weight * k * (
                score - expected_score
            )
            self.history.append(
                {
                    "player_id": player_id,
                    "game_no": self.n_games[player_id],
                    **{column: game[column] for column in order},
                    "elo_before": elo_before[player_id],
                    "elo_after": self.elo[player_id],
                }
            )

    def ratings(self) -> list[dict]:
        return [
            {"player_id": player_id, "elo": elo, "n_games": self.n_games[player_id]}
            for player_id, elo in self.elo.items()
        ]

    def published(self, game_counts: list[dict]) -> list[dict]:
        max_games = {
            row["player_id"]: row["games_played"] or 0
            for row in sorted(game_counts, key=lambda r: r["games_played"] or 0)
        }
        rows = [
            {
                "player_id": player_id,
                "elo": elo,
                "games_played": max_games.get(player_id, 0),
            }
            for player_id, elo in self.elo.items()
        ]
        return [row for row in rows if row["games_played"] >= 10]
