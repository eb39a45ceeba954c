-- Chi-square of each card over seats and stages, as the sum of observed^2 / expected less the total.
WITH seats AS (
    SELECT * FROM (SELECT DISTINCT * FROM rounds) QUALIFY count(*) OVER (PARTITION BY game_id, round) = 4
),
cells AS (
    SELECT card, seat, size, count(*) AS observed, sum(count(*)) OVER (PARTITION BY card) AS total
    FROM (
        SELECT seat, 8 AS size, unnest(list_distinct(gr_cards)) AS card FROM seats
        UNION ALL
        SELECT seat, 6, unnest(list_distinct(extra_cards)) FROM seats
    )
    WHERE regexp_full_match(card, '[BGRS]([2-9BDKA]|10)|Ma|Hu|Ph|Dr')
    GROUP BY card, seat, size
)
SELECT card, total::BIGINT AS n_dealt, sum(if(size = 8, observed, 0))::BIGINT AS n_first8,
       sum(observed * observed / (total * size / 56)) - total AS chi_square
FROM cells
GROUP BY card, total
