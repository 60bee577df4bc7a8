-- The feed's days against the history's.
SELECT amfi_code, n_equal, n_different, n_feed_only,
    (SELECT count(*) FROM observations o WHERE o.amfi_code = c.amfi_code AND o.date BETWEEN first_date AND last_date)
        - n_equal - n_different AS n_history_only,
    max_difference
FROM (
    SELECT amfi_code, min(date) AS first_date, max(date) AS last_date, count(*) FILTER (f.nav = h.nav) AS n_equal,
        count(*) FILTER (f.nav <> h.nav) AS n_different, count(*) - count(h.nav) AS n_feed_only,
        max(abs(f.nav - h.nav)) AS max_difference
    FROM feed_observations f LEFT JOIN observations h USING (amfi_code, date) GROUP BY amfi_code
) c
