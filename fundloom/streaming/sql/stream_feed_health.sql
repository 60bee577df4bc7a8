-- The fetches of each day by status.
SELECT fetched_at::DATE AS fetch_date, count(*) AS n_fetches, count(*) FILTER (status = 'ok') AS n_ok,
    count(*) FILTER (status = 'http_error') AS n_http_error, count(*) FILTER (status = 'bad_json') AS n_bad_json,
    count(*) FILTER (status = 'bad_structure') AS n_bad_structure, count(*) FILTER (status = 'no_rows') AS n_no_rows
FROM fetches GROUP BY ALL
