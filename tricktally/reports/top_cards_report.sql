-- The eight most frequent cards in hands that went out first.
WITH cards AS (
    SELECT 'grand' AS report, unnest(gr_cards) AS card FROM rounds WHERE out_pos = 1 AND gr_tichu = 1
    UNION ALL
    SELECT 'small', unnest(start_cards) FROM rounds WHERE out_pos = 1 AND tichu = 1
    UNION ALL
    SELECT 'all', unnest(start_cards) FROM rounds WHERE out_pos = 1
)
SELECT report, (row_number() OVER (PARTITION BY report ORDER BY count(*) DESC, card))::INT AS place,
       card, count(*) AS occurrences
FROM cards
GROUP BY report, card
QUALIFY place <= 8
