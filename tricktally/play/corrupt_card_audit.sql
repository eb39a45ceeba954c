-- The cause of each corrupt card.
WITH corrupt AS (SELECT DISTINCT game_id, round, turn, seat, unnest(corrupt_cards) AS card FROM turns)
SELECT c.game_id, c.round, c.turn, card, c.seat,
       CASE WHEN NOT regexp_full_match(card, '[BGRS]([2-9BDKA]|10)|Ma|Hu|Ph|Dr') THEN 'unknown_code'
            WHEN bool_or(t.seat = c.seat AND t.turn <= c.turn) THEN 'already_played'
            WHEN bool_or(t.seat <> c.seat) THEN 'other_seat'
            ELSE 'never_seen' END AS cause,
       if(cause = 'other_seat', min(t.seat) FILTER (t.seat <> c.seat), NULL) AS holder_seat
FROM corrupt c
LEFT JOIN turns t ON t.game_id = c.game_id AND t.round = c.round AND list_contains(t.cards, card)
GROUP BY c.game_id, c.round, c.turn, card, c.seat
