-- Win rates by stratum and call.
WITH rated AS (
    SELECT *,
           CASE WHEN elo IS NULL THEN 'unrated' WHEN elo <= 1437 THEN 'low'
                WHEN elo >= 1574 THEN 'high' ELSE 'middle' END AS stratum
    FROM rounds LEFT JOIN ratings ON player_id = player
)
SELECT stratum, CASE WHEN gr_tichu = 1 THEN 'grand' WHEN tichu = 1 THEN 'small' ELSE 'none' END AS call_type,
       count(*) AS hands, count(*) FILTER (out_pos = 1) AS wins, wins / hands AS win_rate
FROM rated
GROUP BY stratum, call_type
