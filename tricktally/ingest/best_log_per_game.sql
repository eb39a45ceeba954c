-- The best file of each game.
WITH files AS (
    SELECT file_path, modified_at, replace(log_text, chr(0), '') AS text,
           split_part(split_part(file_path, '/', -1), '.', 1) AS stem
    FROM game_logs
)
SELECT stem::BIGINT AS game_id, file_path,
       contains(split_part(trim(text, E' \t\r\n'), E'\n', -1), 'Ergebnis') AS complete,
       (len(string_split(text, E'---------------Gr.Tichukarten------------------\n')) - 1)::INT AS n_rounds,
       count(*) OVER game AS n_files,
       count(DISTINCT text) OVER game AS n_versions
FROM files
WHERE regexp_full_match(stem, '[0-9]{1,18}')
WINDOW game AS (PARTITION BY stem::BIGINT)
QUALIFY row_number() OVER (game ORDER BY complete DESC, n_rounds DESC, modified_at DESC, file_path) = 1
