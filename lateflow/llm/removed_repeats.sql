-- What queries.removed_repeats returns, for DuckDB.
WITH words AS (
    SELECT doc_id, unnest(parts) AS word, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS parts FROM documents)
),
windows AS (
    SELECT *, if(count(*) OVER ahead = 20, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
repeats AS (
    SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, position) > 1 AS is_later
    FROM windows
),
judged AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY position ROWS 19 PRECEDING) AS is_removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT is_removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
