-- Each game summed by team.
WITH seats AS (
    SELECT * FROM (SELECT DISTINCT * FROM rounds) QUALIFY count(*) OVER (PARTITION BY game_id, round) = 4
),
teams AS (
    SELECT game_id, round, max(score) FILTER (seat = 0) AS score_0, max(score) FILTER (seat = 1) AS score_1
    FROM seats
    GROUP BY ALL
),
names AS (SELECT game_id, count(DISTINCT player) AS n_players FROM seats GROUP BY game_id)
SELECT game_id, count(*) AS n_rounds, n_players,
       sum(score_0)::BIGINT AS total_0,
       sum(score_1)::BIGINT AS total_1,
       count(*) FILTER (score_0 > score_1) AS rounds_won_0,
       count(*) FILTER (score_1 > score_0) AS rounds_won_1,
       CASE WHEN total_0 > total_1 THEN 0 WHEN total_1 > total_0 THEN 1 END AS leading_team,
       greatest(total_0, total_1) >= 1000 AND total_0 <> total_1 AS finished
FROM teams JOIN names USING (game_id)
GROUP BY game_id, n_players
