-- Running totals and changes of lead.
WITH seats AS (
    SELECT * FROM (SELECT DISTINCT * FROM rounds) QUALIFY count(*) OVER (PARTITION BY game_id, round) = 4
),
teams AS (
    SELECT game_id, round, max(score) FILTER (seat = 0) AS score_0, max(score) FILTER (seat = 1) AS score_1
    FROM seats
    GROUP BY ALL
),
running AS (
    SELECT *, (sum(score_0) OVER so_far)::BIGINT AS total_0, (sum(score_1) OVER so_far)::BIGINT AS total_1
    FROM teams
    WINDOW so_far AS (PARTITION BY game_id ORDER BY round)
)
SELECT game_id, round,
       CASE WHEN score_0 > score_1 THEN 0 WHEN score_1 > score_0 THEN 1 END AS round_winner,
       total_0, total_1,
       coalesce(sign(total_0 - total_1) = (
           SELECT arg_max(sign(e.total_1 - e.total_0), e.round)
           FROM running e
           WHERE e.game_id = r.game_id AND e.round < r.round AND e.total_0 <> e.total_1
       ), false) AS lead_changed
FROM running r
