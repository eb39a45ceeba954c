-- Which opponent gets the Dragon's trick.
WITH moves AS (SELECT DISTINCT * FROM turns),
gifts AS (
    SELECT d.game_id, d.round, d.turn, (d.seat + 1) % 4 AS left_seat, (d.seat + 3) % 4 AS right_seat,
           n.dragon_passed_to AS receiver
    FROM moves d
    JOIN moves n ON n.game_id = d.game_id AND n.round = d.round AND n.turn - 1 = d.turn
    WHERE list_contains(d.cards_played, 'Dr') AND n.dragon_passed_to IS NOT NULL
),
sized AS (
    SELECT CASE WHEN bool_or(m.seat = left_seat AND m.player = receiver) THEN 'left'
                WHEN bool_or(m.seat = right_seat AND m.player = receiver) THEN 'right' END AS side,
           coalesce(arg_min(len(m.cards), m.turn) FILTER (m.seat = left_seat AND m.turn > g.turn), 0)
           - coalesce(arg_min(len(m.cards), m.turn) FILTER (m.seat = right_seat AND m.turn > g.turn), 0) AS left_surplus
    FROM gifts g
    JOIN moves m ON m.game_id = g.game_id AND m.round = g.round
    GROUP BY g.game_id, g.round, g.turn
)
SELECT side,
       CASE sign(if(side = 'left', left_surplus, -left_surplus))
           WHEN 1 THEN 'more' WHEN -1 THEN 'fewer' ELSE 'equal' END
           AS receiver_holds,
       count(*) AS gifts, count(*) / sum(count(*)) OVER () AS share
FROM sized
WHERE side IS NOT NULL
GROUP BY side, receiver_holds
