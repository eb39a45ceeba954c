-- Games, wins, losses and draws per player.
WITH latest AS (SELECT * FROM games QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY split_no DESC) = 1),
listed AS (
    SELECT game_id, draw, unnest(winners) AS player_id, true AS won FROM latest
    UNION
    SELECT game_id, draw, unnest(losers), false FROM latest
)
SELECT player_id,
       count(DISTINCT game_id) AS games_played,
       count(*) FILTER (draw = 0 AND won) AS wins,
       count(*) FILTER (draw = 0 AND NOT won) AS losses,
       count(DISTINCT game_id) FILTER (draw = 1) AS draws
FROM listed
GROUP BY player_id
