-- Established players by saved rating.
SELECT player_id, elo, games_played,
       rank() OVER (ORDER BY elo DESC) AS place,
       (rank() OVER (ORDER BY elo) - 1) / count(*) OVER () AS share_below,
       CASE WHEN elo <= 1437 THEN 'low' WHEN elo >= 1574 THEN 'high' ELSE 'middle' END AS stratum
FROM ratings
JOIN (SELECT player_id, max(games_played) AS games_played FROM player_games GROUP BY player_id) USING (player_id)
WHERE games_played >= 10
