-- How each player plays.
WITH seats AS (SELECT DISTINCT * FROM rounds)
SELECT player, count(*) AS hands, count(DISTINCT game_id) AS n_games,
       count(*) FILTER (out_pos = 1) AS first_outs,
       count(*) FILTER (gr_tichu = 1) AS grand_calls,
       count(*) FILTER (gr_tichu = 1 AND out_pos = 1) AS grand_wins,
       count(*) FILTER (tichu > gr_tichu) AS small_calls,
       count(*) FILTER (tichu > gr_tichu AND out_pos = 1) AS small_wins,
       avg(out_pos) AS mean_out_pos, avg(score) AS mean_score, elo
FROM seats LEFT JOIN ratings ON player_id = player
GROUP BY player, elo
