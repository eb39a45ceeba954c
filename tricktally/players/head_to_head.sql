-- The record of each two opponents.
WITH latest AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY split_no DESC) = 1)
SELECT least(winner, loser) AS player_a, greatest(winner, loser) AS player_b,
       count(DISTINCT game_id) AS n_games,
       count(DISTINCT game_id) FILTER (draw = 0 AND winner < loser) AS a_wins,
       count(DISTINCT game_id) FILTER (draw = 0 AND winner > loser) AS b_wins,
       count(DISTINCT game_id) FILTER (draw = 1) AS draws
FROM latest, unnest(winners) w(winner), unnest(losers) l(loser)
WHERE winner <> loser
GROUP BY player_a, player_b
