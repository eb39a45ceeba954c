-- Each pair of partners against its expectation.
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
SELECT least(names[1], names[2]) AS player_a, greatest(names[1], names[2]) AS player_b,
       count(*) AS n_games,
       count(*) FILTER (draw = 0 AND won) AS wins,
       count(*) FILTER (draw = 1) AS draws,
       sum(expected) AS expected_points,
       wins + draws / 2 AS actual_points
FROM sides
WHERE len(names) = 2 AND names[1] <> names[2]
GROUP BY player_a, player_b
