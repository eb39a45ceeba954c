-- Giving a special card to an opponent, and winning the round.
WITH scored AS (
    SELECT *, score = max(score) OVER (PARTITION BY game_id, round) AS is_best FROM rounds
),
holders AS (
    SELECT elo,
           list_has_any([deal_left, deal_right], ['Ma', 'Hu', 'Ph', 'Dr']) AS gave,
           is_best AND count(DISTINCT score) OVER (PARTITION BY game_id, round) = 2 AS won
    FROM scored JOIN ratings ON player_id = player
    WHERE list_has_any(gr_cards || extra_cards, ['Ma', 'Hu', 'Ph', 'Dr'])
),
counts AS (
    SELECT stratum, to_opponent, count(elo) AS hands, count(*) FILTER (won) AS wins
    FROM (SELECT stratum, unnest([false, true]) AS to_opponent FROM unnest(['rated', 'high', 'low']) s(stratum))
    LEFT JOIN holders
        ON gave = to_opponent AND CASE stratum WHEN 'high' THEN elo >= 1574 WHEN 'low' THEN elo <= 1437 ELSE true END
    GROUP BY stratum, to_opponent
)
SELECT stratum, to_opponent, hands, 100 * hands / nullif(sum(hands) OVER (PARTITION BY stratum), 0) AS share_pct,
       wins, 100 * wins / nullif(hands, 0) AS win_pct
FROM counts
