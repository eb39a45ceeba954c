-- Changes of player on a seat.
WITH seats AS (SELECT DISTINCT * FROM rounds)
SELECT s.game_id, s.round, s.seat,
       arg_max(e.player, e.round) AS left_player,
       s.player AS new_player,
       bool_or(e.player = s.player) AS returned,
       sum(e.score)::BIGINT AS score_before
FROM seats s
JOIN seats e ON e.game_id = s.game_id AND e.seat = s.seat AND e.round < s.round
GROUP BY s.game_id, s.round, s.seat, s.player
HAVING left_player <> s.player
