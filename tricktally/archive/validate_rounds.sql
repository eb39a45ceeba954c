-- Each round and rule that it breaks.
SELECT game_id, round, 'missing_seat' AS rule FROM rounds GROUP BY game_id, round HAVING count(DISTINCT seat) < 4
UNION
SELECT game_id, round, 'repeated_row' FROM rounds GROUP BY game_id, round, seat HAVING count(*) > 1
UNION
SELECT game_id, round, 'card_count' FROM rounds
WHERE [list_unique(gr_cards), list_unique(extra_cards), list_unique(start_cards)] <> [8, 6, 14]
UNION
SELECT game_id, round, 'unknown_card'
FROM rounds, unnest(gr_cards || extra_cards || start_cards || [deal_left, deal_middle, deal_right]) c(card)
WHERE NOT regexp_full_match(card, '[BGRS]([2-9BDKA]|10)|Ma|Hu|Ph|Dr')
UNION
SELECT g.game_id, g.round, 'lost_give'
FROM rounds g
JOIN rounds r ON r.game_id = g.game_id AND r.round = g.round AND r.seat <> g.seat
WHERE NOT list_contains(
    r.start_cards || [r.deal_left, r.deal_middle, r.deal_right],
    [g.deal_left, g.deal_middle, g.deal_right][(r.seat - g.seat + 4) % 4]
)
UNION
SELECT game_id, round, 'both_calls' FROM rounds WHERE gr_tichu = 1 AND tichu = 1
UNION
SELECT game_id, round, 'odd_wish' FROM rounds WHERE NOT regexp_full_match(wish, '[2-9BDKA]|10')
UNION
SELECT game_id, round, 'empty_name' FROM rounds WHERE player = ''
UNION
SELECT game_id, round, 'shared_name' FROM rounds GROUP BY game_id, round, player HAVING count(DISTINCT seat) > 1
