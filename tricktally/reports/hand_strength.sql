-- Each hand at three stages.
WITH stages AS (
    SELECT game_id, round, seat, unnest(['first8', 'dealt', 'start']) AS stage,
           unnest([gr_cards, gr_cards || extra_cards, start_cards]) AS hand
    FROM (SELECT DISTINCT * FROM rounds)
),
patterns AS (
    SELECT *, array_to_string([if(list_has_any(hand, ['B' || r, 'G' || r, 'R' || r, 'S' || r]), 'x', ' ')
                               FOR r IN ['2', '3', '4', '5', '6', '7', '8', '9', '10', 'B', 'D', 'K', 'A']], '') AS held
    FROM stages
)
SELECT game_id, round, seat, stage,
       len(list_intersect(hand, ['Ma', 'Hu', 'Ph', 'Dr']))::INT AS n_special,
       len(list_intersect(hand, ['Dr', 'Ph', 'Hu', 'Ma', 'BA', 'GA', 'RA', 'SA']))::INT AS n_top8,
       len(list_intersect(hand, ['Dr', 'Ph', 'BA', 'GA', 'RA', 'SA', 'BK', 'GK', 'RK', 'SK']))::INT AS n_top10,
       len(list_intersect(hand, ['BK', 'GK', 'RK', 'SK']))::INT AS n_kings,
       list_has_all(hand, ['Dr', 'Ph']) AS dragon_phoenix,
       list_max([length(run) FOR run IN string_split(held, ' ')])::INT AS longest_run
FROM patterns
