-- The archive with each game that was parsed again replaced by its newest run.
SELECT *, 0 AS run_no FROM rounds WHERE game_id NOT IN (SELECT game_id FROM rerun_rounds)
UNION
SELECT * FROM rerun_rounds QUALIFY run_no = max(run_no) OVER (PARTITION BY game_id)
