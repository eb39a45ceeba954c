WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
               )) AS piece
        FROM documents
    )
), counts AS MATERIALIZED (
    SELECT lang, words[start:start + size - 1] AS phrase, count(*) AS f
    FROM (SELECT lang, words, unnest(range(1, len(words) + 1)) AS start FROM pieces), range(1, 4) sizes(size)
    WHERE start + size - 1 <= len(words)
    GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT lang, phrase, f AS a FROM counts WHERE len(phrase) > 1 AND f >= 10
), inside AS (
    SELECT lang, unnest([phrase[1:2], phrase[2:3]]) AS phrase, a FROM candidates WHERE len(phrase) = 3
), scored AS (
    SELECT c.lang, array_to_string(c.phrase, ' ') AS spelled, a, head.f AS l, rest.f AS r,
           (1000000::HUGEINT * a * a // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(phrase))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.phrase = c.phrase[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.phrase = c.phrase[k + 1:]
    WHERE NOT EXISTS (FROM inside WHERE inside.lang = c.lang AND inside.phrase = c.phrase AND 100 * inside.a >= 50 * c.a)
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
), sizes AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, spelled) AS rank,
       spelled AS phrase, a, l, r, n, score
FROM scored JOIN sizes USING (lang)
QUALIFY rank <= 2000
