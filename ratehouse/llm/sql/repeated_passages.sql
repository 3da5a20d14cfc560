WITH texts AS (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS MATERIALIZED (
    SELECT row_id, doc_id, unnest(CASE WHEN words = [] THEN [NULL] ELSE words END) AS word,
           unnest(range(len(words))) AS place, len(words) AS n_words
    FROM texts
), passages AS (
    SELECT *, CASE WHEN place + 35 <= n_words THEN md5(string_agg(word, ' ') OVER ahead) END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM passages
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM counted
)
SELECT doc_id, n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM judged
GROUP BY row_id, doc_id, n_words
