-- Each game scored with the saved ratings.
WITH latest AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY split_no DESC) = 1),
rated AS (
    SELECT *,
           (SELECT avg(coalesce(elo, 1500)) FROM unnest(winners) w(player_id) LEFT JOIN ratings USING (player_id))
               AS winners_elo,
           (SELECT avg(coalesce(elo, 1500)) FROM unnest(losers) l(player_id) LEFT JOIN ratings USING (player_id))
               AS losers_elo
    FROM latest
    WHERE len(winners) > 0 AND len(losers) > 0
)
SELECT game_id, winners_elo, losers_elo,
       1 / (1 + pow(10, (losers_elo - winners_elo) / 400)) AS expected,
       (SELECT count(*) FROM unnest(winners || losers) p(player_id) ANTI JOIN ratings USING (player_id))::INT
           AS n_unrated,
       draw = 0 AND expected < 0.4 AS upset
FROM rated
