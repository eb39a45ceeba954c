-- Wished ranks and whom they hit.
WITH seats AS (SELECT DISTINCT * FROM rounds),
wishes AS (
    SELECT *,
           if(regexp_full_match(trim(wish, ' '), '[2-9BDKAbdka]|10'), upper(trim(wish, ' ')), 'other') AS wished_rank,
           [suit || wished_rank FOR suit IN ['B', 'G', 'R', 'S'] IF wished_rank <> 'other'] AS wanted
    FROM seats
    WHERE wish IS NOT NULL
)
SELECT wished_rank, count(*) AS wishes,
       count(*) FILTER (list_contains(wanted, w.deal_left)) AS gave_left,
       count(*) FILTER (list_has_any(wanted, l.start_cards)) AS left_holds,
       count(*) FILTER (list_has_any(wanted, p.start_cards)) AS partner_holds,
       count(*) FILTER (w.out_pos = 1) AS wins
FROM wishes w
LEFT JOIN seats l ON l.game_id = w.game_id AND l.round = w.round AND l.seat = (w.seat + 1) % 4
LEFT JOIN seats p ON p.game_id = w.game_id AND p.round = w.round AND p.seat = (w.seat + 2) % 4
GROUP BY wished_rank
