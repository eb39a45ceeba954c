-- The archive with its card lists as text.
SELECT * REPLACE (
    '[' || coalesce(array_to_string(['''' || card || '''' FOR card IN gr_cards], ', '), '') || ']' AS gr_cards,
    '[' || coalesce(array_to_string(['''' || card || '''' FOR card IN extra_cards], ', '), '') || ']' AS extra_cards,
    '[' || coalesce(array_to_string(['''' || card || '''' FOR card IN start_cards], ', '), '') || ']' AS start_cards
)
FROM rounds
