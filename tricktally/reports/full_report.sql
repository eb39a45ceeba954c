-- The 32 win and call rates for each of three strata.
WITH hands AS (
    SELECT *, unnest(['gr_cards', 'start_cards']) AS hand_name, unnest([gr_cards, start_cards]) AS hand
    FROM rounds LEFT JOIN ratings ON player_id = player
),
sections(section, hand_name) AS (
    VALUES ('grand_wins', 'gr_cards'), ('small_wins', 'start_cards'), ('all_wins', 'gr_cards'),
           ('grand_calls', 'gr_cards'), ('either_calls', 'start_cards'), ('dog', 'gr_cards')
),
lines AS (
    SELECT *, unnest(CASE
        WHEN section = 'dog' THEN ['first8', 'first14', 'to_partner', 'received']
        WHEN section LIKE '%calls' THEN ['dragon_phoenix', 'top8', 'top10', 'top10_two_kings', 'bomb']
        ELSE ['any', 'dragon_phoenix', 'top8', 'top10', 'top10_two_kings', 'bomb'] END) AS hand_test
    FROM (SELECT *, unnest(['low', 'high', 'all']) AS stratum FROM sections)
),
counts AS (
    SELECT stratum, section, hand_test, count(*) AS total,
           count(*) FILTER (CASE WHEN hand_test = 'dragon_phoenix' THEN out_pos = 1
                                 WHEN section = 'grand_calls' THEN gr_tichu = 1
                                 WHEN section = 'either_calls' THEN gr_tichu = 1 OR tichu = 1
                                 ELSE out_pos = 1 END) AS matched
    FROM lines JOIN hands USING (hand_name)
    WHERE CASE stratum WHEN 'low' THEN elo <= 1437 WHEN 'high' THEN elo >= 1574 ELSE true END
      AND CASE WHEN section IN ('grand_wins', 'dog') THEN gr_tichu = 1
               WHEN section = 'small_wins' THEN tichu = 1
               ELSE true END
      AND CASE hand_test
              WHEN 'any' THEN true
              WHEN 'dragon_phoenix' THEN list_has_all(hand, ['Dr', 'Ph'])
              WHEN 'top8' THEN len(list_intersect(hand, ['Dr', 'Ph', 'Hu', 'Ma', 'BA', 'GA', 'RA', 'SA'])) >= 4
              WHEN 'top10' THEN
                  len(list_intersect(hand, ['Dr', 'Ph', 'BA', 'GA', 'RA', 'SA', 'BK', 'GK', 'RK', 'SK'])) >= 4
              WHEN 'top10_two_kings' THEN
                  len(list_intersect(hand, ['Dr', 'Ph', 'BA', 'GA', 'RA', 'SA', 'BK', 'GK', 'RK', 'SK'])) >= 4
                  AND len(list_intersect(hand, ['BK', 'GK', 'RK', 'SK'])) <= 2
              WHEN 'bomb' THEN bomb_received = 1
              WHEN 'first8' THEN list_contains(gr_cards, 'Hu')
              WHEN 'first14' THEN list_contains(gr_cards || extra_cards, 'Hu')
              WHEN 'to_partner' THEN deal_middle = 'Hu'
              ELSE list_contains(start_cards, 'Hu') AND NOT list_contains(gr_cards || extra_cards, 'Hu')
          END
    GROUP BY stratum, section, hand_test
)
SELECT stratum, section, hand_test, coalesce(c.total, 0) AS total, coalesce(c.matched, 0) AS matched,
       100 * c.matched / c.total AS rate
FROM lines LEFT JOIN counts c USING (stratum, section, hand_test)
