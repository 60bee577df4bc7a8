-- Each fetch's status and element counts.
SELECT fetch_id, scheme_code, status, n_rows, n_usable
FROM fetches LEFT JOIN (
    SELECT fetch_id, count(*) AS n_rows, count(date) FILTER (nav > 0) AS n_usable FROM feed_elements GROUP BY fetch_id
) USING (fetch_id)
