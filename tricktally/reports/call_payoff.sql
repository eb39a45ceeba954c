-- Margins by top cards and call.
WITH seats AS (
    SELECT * FROM (SELECT DISTINCT * FROM rounds) QUALIFY count(*) OVER (PARTITION BY game_id, round) = 4
),
margins AS (
    SELECT s.*, s.score::BIGINT - n.score AS margin
    FROM seats s
    JOIN seats n ON n.game_id = s.game_id AND n.round = s.round AND n.seat = (s.seat + 1) % 4
)
SELECT len(list_intersect(gr_cards, ['Dr', 'Ph', 'BA', 'GA', 'RA', 'SA', 'BK', 'GK', 'RK', 'SK']))::INT AS n_top10,
       CASE WHEN gr_tichu = 1 THEN 'grand' WHEN tichu = 1 THEN 'small' ELSE 'none' END AS call_type,
       count(*) AS hands, count(*) FILTER (out_pos = 1) AS wins,
       avg(margin) AS mean_margin, median(margin::DOUBLE) AS median_margin
FROM margins
GROUP BY n_top10, call_type
