-- Win rates with and without each card.
WITH hands AS (
    SELECT out_pos, unnest(['first8', 'start']) AS stage, unnest([gr_cards, start_cards]) AS hand FROM rounds
),
tests AS (
    SELECT stage, card, list_contains(hand, card) AS held, (out_pos = 1)::INT AS won
    FROM hands JOIN (SELECT DISTINCT stage, unnest(hand) AS card FROM hands) USING (stage)
)
SELECT stage, card,
       count(*) FILTER (held) AS hands,
       count(*) FILTER (held AND won = 1) AS wins,
       avg(won) FILTER (held) AS win_rate,
       avg(won) FILTER (NOT held) AS win_rate_without,
       win_rate / nullif(win_rate_without, 0) AS lift
FROM tests
GROUP BY stage, card
