-- The tricks of each round.
WITH moves AS (SELECT DISTINCT * FROM turns),
plays AS (
    SELECT *, lag(turn) OVER earlier AS last_turn, lag(seat) OVER earlier AS last_seat,
           lag(list_contains(cards_played, 'Hu')) OVER earlier AS after_dog
    FROM moves
    WHERE cards_played IS NOT NULL
    WINDOW earlier AS (PARTITION BY game_id, round ORDER BY turn)
),
marked AS (
    SELECT p.game_id, p.round, p.turn, p.seat, p.cards_played,
           last_turn IS NULL OR after_dog
           OR count(*) FILTER (m.turn > last_turn AND m.turn < p.turn) >= 3 - count(DISTINCT m.seat) FILTER (
               m.turn < p.turn AND m.seat <> last_seat AND list_has_all(m.cards_played, m.cards)
           ) AS opens
    FROM plays p
    JOIN moves m ON m.game_id = p.game_id AND m.round = p.round
    GROUP BY p.game_id, p.round, p.turn, p.seat, p.cards_played, last_turn, after_dog
)
SELECT game_id, round, trick_no, min(turn) AS first_turn, arg_min(seat, turn) AS leader_seat,
       arg_max(seat, turn) AS top_seat, count(*)::INT AS n_plays,
       sum(list_sum([
           CASE WHEN regexp_full_match(card, '[BGRS]5') THEN 5 WHEN regexp_full_match(card, '[BGRS](10|K)') THEN 10
                WHEN card = 'Dr' THEN 25 WHEN card = 'Ph' THEN -25 ELSE 0 END
           FOR card IN cards_played
       ]))::INT AS points
FROM (SELECT *, (sum(opens::INT) OVER (PARTITION BY game_id, round ORDER BY turn) - 1)::INT AS trick_no FROM marked)
GROUP BY game_id, round, trick_no
