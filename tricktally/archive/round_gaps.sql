-- Runs of missing round numbers.
WITH absent AS (
    SELECT game_id, unnest(range(max(round))) AS round FROM rounds GROUP BY game_id
    EXCEPT
    SELECT game_id, round FROM rounds
)
SELECT game_id, min(round)::INT AS first_missing, max(round)::INT AS last_missing, count(*)::INT AS n_missing
FROM (SELECT *, round - row_number() OVER (PARTITION BY game_id ORDER BY round) AS run FROM absent)
GROUP BY game_id, run
