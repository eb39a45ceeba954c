-- The plays that make up at least one in a thousand.
SELECT array_to_string(list_sort(cards_played), ' ') AS play, count(*) AS occurrences,
       (sum(count(*)) OVER ())::BIGINT AS n_plays
FROM turns
WHERE cards_played IS NOT NULL
GROUP BY play
QUALIFY 1000 * occurrences >= n_plays
