-- Each player's sittings.
WITH appearances AS (
    SELECT DISTINCT game_id, played_at, unnest(coalesce(winners, []) || coalesce(losers, [])) AS player_id
    FROM games
    WHERE played_at IS NOT NULL
),
gaps AS (
    SELECT *, played_at > lag(played_at) OVER (PARTITION BY player_id ORDER BY played_at) + INTERVAL 60 MINUTE AS starts
    FROM appearances
)
SELECT player_id, min(played_at) AS started_at, max(played_at) AS ended_at, count(*) AS n_games
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY player_id ORDER BY played_at) AS sitting FROM gaps)
GROUP BY player_id, sitting
