-- What each rating stratum covers.
WITH rated AS (
    SELECT *,
           CASE WHEN elo IS NULL THEN 'unrated' WHEN elo <= 1437 THEN 'low'
                WHEN elo >= 1574 THEN 'high' ELSE 'middle' END AS stratum
    FROM rounds LEFT JOIN ratings ON player_id = player
)
SELECT stratum, count(*) AS hands, count(DISTINCT player) AS n_players, count(DISTINCT game_id) AS n_games,
       count(*) / (SELECT count(*) FROM rounds) AS share, avg(elo) AS mean_elo,
       first(player ORDER BY own_hands DESC, player) AS top_player, max(own_hands) AS top_player_hands
FROM (SELECT *, count(*) OVER (PARTITION BY player) AS own_hands FROM rated)
GROUP BY stratum
