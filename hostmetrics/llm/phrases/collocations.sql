WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
), frequent AS (
    SELECT lang, words[place:place + width - 1] AS run, array_to_string(run, ' ') AS phrase, count(*) AS f
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM pieces), range(1, 4) AS widths(width)
    WHERE place + width - 1 <= len(words)
    GROUP BY lang, run HAVING f >= 10
), cuts AS (
    SELECT whole.lang, whole.phrase, whole.f AS a, head.f AS l, rest.f AS r,
        (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(run))) AS k FROM frequent) AS whole
    JOIN frequent AS head ON head.lang = whole.lang AND head.run = whole.run[:k]
    JOIN frequent AS rest ON rest.lang = whole.lang AND rest.run = whole.run[k + 1:]
    WHERE NOT EXISTS (
        SELECT 1 FROM (SELECT lang, f, unnest([run[:2], run[2:]]) AS held FROM frequent WHERE len(run) = 3) AS longer
        WHERE longer.lang = whole.lang AND held = whole.run AND 100 * longer.f >= 50 * whole.f
    )
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
