-- Each distinct fetch with its status. Unlike the job, this does not handle keys that are given twice.
SELECT fetch_id, scheme_code, fetched_at, json_extract(doc, '$.data[*]') AS elements,
    CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN NOT list_has_all(json_keys(doc), ['meta', 'data']) THEN 'bad_structure'
        WHEN json_type(doc, '$.data') <> 'ARRAY' OR list_distinct(json_type(doc,
            '$.data[*]')) <> ['OBJECT'] THEN 'no_rows'
        ELSE 'ok' END AS status
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM nav_payloads)
