-- Team scores split into call stakes and card points.
WITH seats AS (
    SELECT * FROM (SELECT DISTINCT * FROM rounds) QUALIFY count(*) OVER (PARTITION BY game_id, round) = 4
),
teams AS (
    SELECT game_id, round, seat % 2 AS team,
           arg_min(score, seat) AS score,
           sum(if(gr_tichu = 1, 200, 100 * tichu) * if(out_pos = 1, 1, -1))::INT AS call_points,
           arg_min(score, seat) - call_points AS card_points,
           list(out_pos ORDER BY out_pos) = [1, 2] AS double_victory
    FROM seats
    GROUP BY game_id, round, team
)
SELECT own.*,
       CASE WHEN own.double_victory OR other.double_victory
            THEN (NOT own.double_victory OR (own.card_points = 200 AND other.card_points = 0))
                 AND (NOT other.double_victory OR (other.card_points = 200 AND own.card_points = 0))
            ELSE own.card_points + other.card_points = 100
                 AND own.card_points % 5 = 0 AND own.card_points BETWEEN -25 AND 125
                 AND other.card_points % 5 = 0 AND other.card_points BETWEEN -25 AND 125
       END AS consistent
FROM teams own
JOIN teams other ON other.game_id = own.game_id AND other.round = own.round AND other.team <> own.team
