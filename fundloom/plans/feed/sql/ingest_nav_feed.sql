-- The report on each listed scheme's latest fetch.
SELECT scheme_name, scheme_code, trim(regexp_replace(scheme_name, '[^\pL\pN_-]', '_', 'g'), '_') AS slug, fetch_id,
    coalesce(status, 'missing') AS status, n_rows, if(status = 'ok', coalesce(fields, ''), NULL) AS csv_columns,
    last_date, last_nav
FROM feed_schemes
LEFT JOIN (
    SELECT * FROM fetches QUALIFY row_number()
        OVER (PARTITION BY scheme_code ORDER BY fetched_at DESC, fetch_id DESC) = 1
) USING (scheme_code)
LEFT JOIN (
    SELECT fetch_id, count(*) AS n_rows, last(date ORDER BY element_no) AS last_date,
        last(nav ORDER BY element_no) AS last_nav
    FROM feed_elements GROUP BY fetch_id
) USING (fetch_id)
LEFT JOIN (
    SELECT fetch_id, string_agg(DISTINCT field, ',' ORDER BY field) AS fields FROM flatten_payloads GROUP BY fetch_id
) USING (fetch_id)
