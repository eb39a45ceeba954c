-- Rounds whose deal first occurred in another game.
WITH seats AS (
    SELECT * FROM (SELECT DISTINCT * FROM rounds) QUALIFY count(*) OVER (PARTITION BY game_id, round) = 4
),
deals AS (
    SELECT game_id, round,
           list(list_sort(list_distinct(gr_cards || extra_cards)) ORDER BY seat) AS deal,
           list(player ORDER BY seat) AS players
    FROM seats
    GROUP BY game_id, round
)
SELECT game_id, round,
       first_value(game_id) OVER same AS first_game_id,
       first_value(round) OVER same AS first_round,
       players = first_value(players) OVER same AS same_players
FROM deals
WINDOW same AS (PARTITION BY deal ORDER BY game_id, round)
QUALIFY game_id <> first_game_id
