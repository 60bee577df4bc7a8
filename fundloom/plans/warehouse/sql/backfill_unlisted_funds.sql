-- The fact rows of each unlisted code, and the strings in the meta of its latest fetch that names it.
WITH used AS (
    SELECT amfi_code FROM daily_nav UNION ALL SELECT amfi_code FROM clean_transactions
    UNION ALL SELECT amfi_code FROM performance_rows UNION ALL SELECT amfi_code FROM aum_points
), named AS (
    SELECT DISTINCT as_code(scheme_code) AS amfi_code, fetch_id, fetched_at,
        [if(json_type(meta, '$.' || key) = 'VARCHAR', json_extract_string(meta, '$.' || key), NULL)
            FOR key IN ['scheme_name', 'fund_house', 'scheme_category']] AS texts
    FROM (SELECT *, json_extract(if(json_valid(body), body, NULL), '$.meta') AS meta FROM nav_payloads)
    WHERE fetch_id IN (SELECT fetch_id FROM fetches WHERE status IN ('ok', 'no_rows'))
), latest AS (
    SELECT * FROM named WHERE texts[1] IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT amfi_code, n_fact_rows, fetch_id, texts[1] AS fund_name, texts[2] AS fund_house, texts[3] AS category
FROM (SELECT amfi_code, count(*) AS n_fact_rows FROM used WHERE amfi_code IS NOT NULL GROUP BY amfi_code)
ANTI JOIN listed_funds USING (amfi_code)
LEFT JOIN latest USING (amfi_code)
