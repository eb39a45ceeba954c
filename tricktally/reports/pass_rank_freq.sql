-- Given ranks per direction.
SELECT direction,
       CASE WHEN regexp_full_match(card, '[BGRS]([2-9BDKA]|10)') THEN substr(card, 2)
            WHEN card = 'Ma' THEN '1' WHEN card = 'Hu' THEN 'Dog'
            WHEN card = 'Ph' THEN 'Phoenix' WHEN card = 'Dr' THEN 'Dragon'
            ELSE 'unknown' END AS rank_label,
       count(*) AS occurrences,
       count(*) / (SELECT count(*) FROM rounds) AS proportion
FROM (
    SELECT unnest(['left', 'middle', 'right']) AS direction, unnest([deal_left, deal_middle, deal_right]) AS card
    FROM rounds
)
GROUP BY direction, rank_label
