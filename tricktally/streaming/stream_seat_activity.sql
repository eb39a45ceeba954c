-- Each seat's plays and passes beside its result.
WITH seats AS (SELECT DISTINCT * FROM rounds),
moves AS (SELECT DISTINCT * FROM turns)
SELECT game_id, round, seat, seats.player, out_pos, score, count(cards_played) AS plays,
       count(*) FILTER (cards_played IS NULL) AS passes, coalesce(sum(len(cards_played)), 0)::BIGINT AS cards_put
FROM seats JOIN moves USING (game_id, round, seat)
GROUP BY ALL
