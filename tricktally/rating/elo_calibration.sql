-- Expected against actual scores.
WITH latest AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY split_no DESC) = 1),
rated AS (
    SELECT *,
           (SELECT avg(coalesce(elo, 1500)) FROM unnest(winners) w(player_id) LEFT JOIN ratings USING (player_id))
               AS winners_elo,
           (SELECT avg(coalesce(elo, 1500)) FROM unnest(losers) l(player_id) LEFT JOIN ratings USING (player_id))
               AS losers_elo
    FROM latest
    WHERE len(winners) > 0 AND len(losers) > 0
),
sides AS (
    SELECT winners AS names, draw, true AS won, 1 / (1 + pow(10, (losers_elo - winners_elo) / 400)) AS expected
    FROM rated
    UNION ALL
    SELECT losers, draw, false, 1 / (1 + pow(10, (winners_elo - losers_elo) / 400)) FROM rated
)
SELECT (round(expected * 20) * 5)::INT AS expected_pct, count(*) AS n_sides, avg(expected) AS mean_expected,
       avg(if(draw = 1, 0.5, won::DOUBLE)) AS mean_actual
FROM sides
GROUP BY expected_pct
