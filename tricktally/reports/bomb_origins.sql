-- Bombs before and after the exchange, against the logged flag.
WITH deck AS (SELECT ['B', 'G', 'R', 'S'] AS suits,
                     ['2', '3', '4', '5', '6', '7', '8', '9', '10', 'B', 'D', 'K', 'A'] AS ranks),
shapes AS (
    SELECT [[s || r FOR s IN suits] FOR r IN ranks]
           || flatten([[[s || r FOR r IN ranks[low:low + 4]] FOR low IN range(1, 10)] FOR s IN suits]) AS bombs
    FROM deck
),
hands AS (
    SELECT bomb_received, out_pos,
           list_bool_or([list_has_all(gr_cards || extra_cards, bomb) FOR bomb IN bombs]) AS dealt_bomb,
           list_bool_or([list_has_all(start_cards, bomb) FOR bomb IN bombs]) AS start_bomb
    FROM (SELECT *, (SELECT bombs FROM shapes) AS bombs FROM (SELECT DISTINCT * FROM rounds))
)
SELECT dealt_bomb, start_bomb, bomb_received, count(*) AS hands, count(*) FILTER (out_pos = 1) AS wins,
       wins / count(*) AS win_rate
FROM hands
GROUP BY dealt_bomb, start_bomb, bomb_received
