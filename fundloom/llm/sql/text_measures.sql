-- The base measures of text quality, with one row per 8-word window and per word in it.
WITH docs AS MATERIALIZED (SELECT * FROM document_words),
placed AS (SELECT doc_no, generate_subscripts(words, 1) AS start, unnest(words) AS word FROM docs),
windows AS (
    SELECT doc_no, start, string_agg(word, ' ') OVER eight AS passage FROM placed
    WINDOW eight AS (PARTITION BY doc_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER eight = 8
), repeated AS (SELECT doc_no, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_no, passage) > 1),
covered AS (
    SELECT doc_no, count(DISTINCT place) AS n
    FROM (SELECT doc_no, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY doc_no
), lined AS (
    SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines FROM docs
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN covered USING (doc_no)
