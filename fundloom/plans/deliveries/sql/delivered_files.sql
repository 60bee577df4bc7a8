-- Each CSV file with its header and records, which are null if it is unreadable.
WITH named AS (
    SELECT file_id, delivery_id, file_name, file_name[:-5] AS dataset,
        regexp_replace(content, '^\x{FEFF}', '') || chr(10) AS text
    FROM delivery_files WHERE file_name LIKE '%.csv'
), tokens AS (
    -- A token is a field and the character that ends it.
    SELECT file_id, generate_subscripts(found, 1) AS token_no, unnest(found) AS token
    FROM (
        SELECT file_id, regexp_extract_all(text, '("([^"]|"")*")?([^",\r\n][^,\r\n]*)?[,\r\n]') AS found FROM named
    )
), fields AS (
    SELECT *, count(*) FILTER (token[-1] <> ',') OVER (
            PARTITION BY file_id ORDER BY token_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no,
        regexp_extract(token[:-2], '(?s)^(?:"((?:[^"]|"")*)")?(.*)', ['inside', 'rest']) AS parts
    FROM tokens
), lines AS (
    SELECT file_id, line_no, list(replace(parts.inside, '""', '"') || parts.rest ORDER BY token_no) AS line,
        sum(length(token)) AS n_chars
    FROM fields GROUP BY ALL
), texts AS (
    SELECT file_id, list(line ORDER BY line_no) FILTER (n_chars > 1) AS kept, sum(n_chars) AS n_read,
        max(len(line)) AS widest
    FROM lines GROUP BY file_id
)
SELECT file_id, delivery_id, file_name, dataset,
    CASE WHEN lower(dataset) IN ('fund_master', 'fund master', 'fundmaster') THEN 'master'
        WHEN lower(dataset) IN ('nav_history', 'nav history', 'navhistory') THEN 'history'
        WHEN lower(dataset) = 'investor_transactions' THEN 'transactions'
        WHEN lower(dataset) = 'scheme_performance' THEN 'performance' ELSE 'other' END AS kind,
    coalesce(n_read = length(text) AND widest = len(kept[1]), false) AS readable,
    CASE WHEN n_read IS DISTINCT FROM length(text) THEN 'unclosed_quote' WHEN kept IS NULL THEN 'no_record'
        WHEN NOT readable THEN 'long_record' END AS problem,
    if(readable, kept[1], NULL) AS headers, if(readable, kept[2:], NULL) AS records
FROM named JOIN texts USING (file_id)
