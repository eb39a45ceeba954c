-- Games and players per day.
SELECT played_at::DATE AS play_date, count(DISTINCT game_id) AS n_games,
       list_unique(flatten(list(coalesce(winners, []) || coalesce(losers, []))))::BIGINT AS n_players,
       max(split_no) AS last_split
FROM games
WHERE played_at IS NOT NULL
GROUP BY play_date
