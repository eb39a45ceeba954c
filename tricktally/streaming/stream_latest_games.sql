-- The newest valid result of each game.
SELECT *, (count(DISTINCT split_no) OVER (PARTITION BY game_id))::INT AS n_deliveries
FROM games
WHERE len(winners) > 0 AND len(losers) > 0
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY split_no DESC) = 1
