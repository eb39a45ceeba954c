-- Calls by rating band, with Wilson intervals.
WITH counts AS (
    SELECT (floor(elo / 50) * 50)::INT AS elo_band,
           CASE WHEN gr_tichu = 1 THEN 'grand' WHEN tichu = 1 THEN 'small' ELSE 'none' END AS call_type,
           count(*) AS n, count(*) FILTER (out_pos = 1) AS wins
    FROM rounds JOIN ratings ON player_id = player
    GROUP BY elo_band, call_type
),
parts AS (
    SELECT *, wins / n AS p, 1.96::DOUBLE AS z, (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS half
    FROM counts
)
SELECT elo_band, call_type, n AS hands, n / sum(n) OVER (PARTITION BY elo_band) AS share, wins, p AS win_rate,
       if(wins = 0, 0, centre - half) AS ci_low, if(wins = n, 1, centre + half) AS ci_high
FROM parts
