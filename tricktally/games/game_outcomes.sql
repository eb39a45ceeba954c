-- Winners, losers and draw flag of each game with at most two distinct totals.
WITH totals AS (SELECT game_id, seat, player, sum(score) AS total FROM rounds GROUP BY ALL),
placed AS (
    SELECT *, count(DISTINCT total) OVER game AS n_totals,
           CASE WHEN n_totals = 1 THEN seat % 2 = 0 ELSE total = max(total) OVER game END AS first_side
    FROM totals
    WINDOW game AS (PARTITION BY game_id)
),
outcomes AS (
    SELECT game_id,
           list(player ORDER BY player) FILTER (first_side) AS winners,
           list(player ORDER BY player) FILTER (NOT first_side) AS losers,
           (n_totals = 1)::INT AS draw
    FROM placed
    WHERE n_totals <= 2
    GROUP BY game_id, n_totals
)
SELECT * FROM outcomes
