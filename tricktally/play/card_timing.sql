-- When each card is played.
WITH moves AS (SELECT DISTINCT * FROM turns),
holdings AS (
    SELECT game_id, round, seat, unnest(list_distinct(cards)) AS card
    FROM (FROM moves QUALIFY turn = min(turn) OVER (PARTITION BY game_id, round, seat))
),
fates AS (
    SELECT card, turn, cards, cards_played
    FROM holdings h
    LEFT JOIN moves m
        ON m.game_id = h.game_id AND m.round = h.round AND m.seat = h.seat AND list_contains(cards_played, card)
    QUALIFY row_number() OVER (PARTITION BY h.game_id, h.round, h.seat, card ORDER BY turn) = 1
)
SELECT card, count(*) AS holdings, count(turn) AS played, count(*) FILTER (len(cards_played) = 1) AS played_alone,
       avg((turn IS NULL)::INT) AS stuck_rate, avg(turn) AS mean_turn, avg(len(cards)) AS mean_hand_size
FROM fates
GROUP BY card
