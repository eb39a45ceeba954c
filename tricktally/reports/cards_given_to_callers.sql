-- Ranks given to Grand callers.
WITH seats AS (SELECT DISTINCT * FROM rounds),
gives AS (
    SELECT game_id, round, seat, unnest([1, 2, 3]) AS step, unnest([deal_left, deal_middle, deal_right]) AS card
    FROM seats
)
SELECT if(step = 2, 'partner', 'opponent') AS giver,
       CASE WHEN regexp_full_match(card, '[BGRS]([2-9BDKA]|10)') THEN substr(card, 2)
            WHEN card = 'Ma' THEN '1' WHEN card = 'Hu' THEN 'Dog'
            WHEN card = 'Ph' THEN 'Phoenix' WHEN card = 'Dr' THEN 'Dragon'
            ELSE 'unknown' END AS rank_label,
       count(*) AS gives,
       count(*) FILTER (out_pos = 1) AS caller_wins,
       caller_wins / count(*) AS caller_win_rate
FROM gives g
JOIN seats c ON c.game_id = g.game_id AND c.round = g.round AND c.seat = (g.seat + step) % 4 AND c.gr_tichu = 1
GROUP BY giver, rank_label
