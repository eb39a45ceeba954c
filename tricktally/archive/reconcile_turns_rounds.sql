-- Whether turns and rounds agree on each round.
WITH moves AS (SELECT DISTINCT * FROM turns),
seats AS (SELECT DISTINCT * FROM rounds WHERE game_id IN (SELECT game_id FROM turns)),
other_hands AS (
    SELECT DISTINCT game_id, round, true AS differs
    FROM (FROM moves QUALIFY turn = min(turn) OVER (PARTITION BY game_id, round, seat))
    JOIN seats USING (game_id, round, seat)
    WHERE NOT (list_has_all(cards, start_cards) AND list_has_all(start_cards, cards))
),
same_winner AS (
    SELECT game_id, round, true AS agrees
    FROM (FROM moves WHERE list_has_all(cards_played, cards)
          QUALIFY turn = min(turn) OVER (PARTITION BY game_id, round))
    JOIN seats USING (game_id, round, seat)
    WHERE out_pos = 1
)
SELECT game_id, round,
       CASE WHEN s.n IS NULL THEN 'only_turns' WHEN t.n IS NULL THEN 'only_rounds' WHEN differs THEN 'hand_mismatch'
            WHEN agrees THEN 'match' ELSE 'finish_mismatch' END AS status,
       coalesce(t.n, 0) AS n_turns,
       coalesce(s.n, 0) AS n_seats
FROM (SELECT game_id, round, count(*) AS n FROM moves GROUP BY ALL) t
FULL JOIN (SELECT game_id, round, count(*) AS n FROM seats GROUP BY ALL) s USING (game_id, round)
LEFT JOIN other_hands USING (game_id, round)
LEFT JOIN same_winner USING (game_id, round)
