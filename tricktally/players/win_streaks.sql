-- Longest and current streaks.
WITH latest AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY split_no DESC) = 1),
results AS (
    SELECT player_id, game_id, if(max(draw) = 1 OR count(*) = 2, 'draw', max(side)) AS result
    FROM (
        SELECT game_id, draw, unnest(winners) AS player_id, 'win' AS side FROM latest
        UNION
        SELECT game_id, draw, unnest(losers), 'loss' FROM latest
    )
    GROUP BY player_id, game_id
),
changes AS (
    SELECT *, result IS DISTINCT FROM lag(result) OVER (PARTITION BY player_id ORDER BY game_id) AS starts FROM results
),
streaks AS (
    SELECT player_id, streak_no, result, count(*) AS n
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY player_id ORDER BY game_id) AS streak_no FROM changes)
    GROUP BY ALL
)
SELECT player_id, sum(n)::BIGINT AS n_games,
       coalesce(max(n) FILTER (result = 'win'), 0) AS longest_win,
       coalesce(max(n) FILTER (result = 'loss'), 0) AS longest_loss,
       last(result ORDER BY streak_no) AS current_result,
       last(n ORDER BY streak_no) AS current_length
FROM streaks
GROUP BY player_id
