-- Where each special card goes and how its holder fares.
WITH seats AS (
    SELECT * FROM (SELECT DISTINCT * FROM rounds) QUALIFY count(*) OVER (PARTITION BY game_id, round) = 4
),
cases AS (
    SELECT s.*, n.score AS next_score,
           unnest(list_intersect(s.gr_cards || s.extra_cards, ['Ma', 'Hu', 'Ph', 'Dr'])) AS card
    FROM seats s
    JOIN seats n ON n.game_id = s.game_id AND n.round = s.round AND n.seat = (s.seat + 1) % 4
)
SELECT CASE WHEN elo IS NULL THEN 'unrated' WHEN elo <= 1437 THEN 'low' WHEN elo >= 1574 THEN 'high' ELSE 'middle' END
           AS stratum,
       card,
       CASE card WHEN deal_left THEN 'left' WHEN deal_middle THEN 'middle' WHEN deal_right THEN 'right' ELSE 'kept' END
           AS route,
       count(*) AS hands,
       count(*) FILTER (out_pos = 1) AS first_outs,
       count(*) FILTER (score > next_score) AS team_wins,
       team_wins / hands AS team_win_rate
FROM cases LEFT JOIN ratings ON player_id = player
GROUP BY stratum, card, route
