-- First plays and how their players fare.
WITH seats AS (SELECT DISTINCT * FROM rounds),
openings AS (
    SELECT * FROM turns WHERE cards_played IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY game_id, round ORDER BY turn) = 1
)
SELECT CASE WHEN gr_tichu = 1 THEN 'grand' WHEN tichu = 1 THEN 'small' ELSE 'none' END AS call_type,
       len(cards_played)::INT AS n_cards, list_contains(cards_played, 'Ma') AS with_mahjong,
       count(*) AS openings, count(*) FILTER (out_pos = 1) AS wins, avg(out_pos) AS mean_out_pos
FROM openings JOIN seats USING (game_id, round, seat)
GROUP BY call_type, n_cards, with_mahjong
