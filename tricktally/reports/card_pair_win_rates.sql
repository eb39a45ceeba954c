-- Wins and Grand calls for each two cards among the first eight.
SELECT card_a, card_b, count(*) AS hands,
       count(*) FILTER (out_pos = 1) AS wins,
       count(*) FILTER (gr_tichu = 1) AS grand_calls,
       count(*) FILTER (gr_tichu = 1 AND out_pos = 1) AS grand_wins,
       wins / hands AS win_rate,
       grand_wins / nullif(grand_calls, 0) AS grand_win_rate
FROM rounds, unnest(list_distinct(gr_cards)) a(card_a), unnest(list_distinct(gr_cards)) b(card_b)
WHERE card_a < card_b
GROUP BY card_a, card_b
