-- Passes by stratum, last player and hand size.
WITH moves AS (SELECT DISTINCT * FROM turns),
situations AS (
    SELECT m.*, CASE (m.seat - p.seat + 4) % 4 WHEN 0 THEN 'self' WHEN 2 THEN 'partner' WHEN 1 THEN 'opponent'
                     WHEN 3 THEN 'opponent' ELSE 'none' END AS last_play_by
    FROM moves m
    ASOF LEFT JOIN (FROM moves WHERE cards_played IS NOT NULL) p
        ON p.game_id = m.game_id AND p.round = m.round AND m.turn > p.turn
)
SELECT CASE WHEN elo IS NULL THEN 'unrated' WHEN elo <= 1437 THEN 'low' WHEN elo >= 1574 THEN 'high' ELSE 'middle' END
           AS stratum,
       last_play_by, len(cards)::INT AS hand_size,
       count(*) AS n_turns, count(*) FILTER (cards_played IS NULL) AS passes, passes / n_turns AS pass_rate
FROM situations LEFT JOIN ratings ON player_id = player
GROUP BY stratum, last_play_by, hand_size
