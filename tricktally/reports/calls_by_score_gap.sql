-- Calls by the lead before the round.
WITH seats AS (
    SELECT * FROM (SELECT DISTINCT * FROM rounds) QUALIFY count(*) OVER (PARTITION BY game_id, round) = 4
),
leads AS (
    SELECT s.game_id, s.round, s.seat, s.gr_tichu, s.tichu, s.out_pos,
           coalesce(sum(if(o.seat = s.seat % 2, o.score, -o.score)) FILTER (o.round < s.round), 0) AS lead_before,
           sum(if(o.seat = s.seat % 2, o.score, -o.score)) AS final_lead
    FROM seats s
    JOIN seats o ON o.game_id = s.game_id AND o.seat < 2
    GROUP BY ALL
),
counts AS (
    SELECT least(greatest(floor(lead_before / 100) * 100, -500), 500)::INT AS lead_band,
           CASE WHEN gr_tichu = 1 THEN 'grand' WHEN tichu = 1 THEN 'small' ELSE 'none' END AS call_type,
           count(*) AS hands, count(*) FILTER (out_pos = 1) AS wins, count(*) FILTER (final_lead > 0) AS ended_ahead
    FROM leads
    GROUP BY lead_band, call_type
)
SELECT lead_band, call_type, hands, hands / sum(hands) OVER (PARTITION BY lead_band) AS share, wins, ended_ahead
FROM counts
