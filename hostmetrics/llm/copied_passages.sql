WITH runs AS (
    SELECT doc_id, place AS start, string_agg(word, ' ') OVER ahead AS run
    FROM document_words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), copied AS (
    SELECT doc_id, start FROM runs QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place, true AS gone FROM copied
)
SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
FROM documents LEFT JOIN document_words USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
