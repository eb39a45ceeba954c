-- How the newest runs change the outcomes of their games.
WITH versions AS (
    SELECT 'old' AS version, * FROM rounds WHERE game_id IN (SELECT game_id FROM rerun_rounds)
    UNION
    SELECT 'new', * EXCLUDE (run_no) FROM rerun_rounds QUALIFY run_no = max(run_no) OVER (PARTITION BY game_id)
),
totals AS (SELECT version, game_id, seat, player, sum(score) AS total FROM versions GROUP BY ALL),
placed AS (
    SELECT *, count(DISTINCT total) OVER game AS n_totals,
           CASE WHEN n_totals = 1 THEN seat % 2 = 0 ELSE total = max(total) OVER game END AS first_side
    FROM totals
    WINDOW game AS (PARTITION BY version, game_id)
),
outcomes AS (
    SELECT version, game_id,
           list(player ORDER BY player) FILTER (first_side) AS winners,
           list(player ORDER BY player) FILTER (NOT first_side) AS losers,
           (n_totals = 1)::INT AS draw
    FROM placed
    WHERE n_totals <= 2
    GROUP BY version, game_id, n_totals
)
SELECT game_id,
       CASE WHEN o.draw IS NULL THEN 'insert' WHEN n.draw IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       n.winners, n.losers, n.draw
FROM (FROM outcomes WHERE version = 'old') o
FULL JOIN (FROM outcomes WHERE version = 'new') n USING (game_id)
WHERE o.winners IS DISTINCT FROM n.winners OR o.losers IS DISTINCT FROM n.losers OR o.draw IS DISTINCT FROM n.draw
