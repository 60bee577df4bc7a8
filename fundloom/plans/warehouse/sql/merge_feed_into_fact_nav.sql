-- The daily NAV rebuilt from history and feed together, compared with that of the history alone.
WITH merged AS (
    SELECT amfi_code, date, coalesce(f.nav, h.nav) AS nav, CASE
        WHEN f.nav IS NULL THEN 'history' ELSE 'feed' END AS origin
    FROM observations h FULL JOIN feed_observations f USING (amfi_code, date)
), calendar AS (
    SELECT amfi_code, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM merged GROUP BY amfi_code
)
SELECT c.amfi_code, c.date, m.nav, CASE WHEN m.date = c.date THEN m.origin ELSE 'filled' END AS origin,
    CASE WHEN d.nav IS NULL THEN 'inserted' WHEN d.nav <> m.nav THEN 'updated' ELSE 'unchanged' END AS outcome
FROM calendar c
ASOF JOIN merged m ON c.amfi_code = m.amfi_code AND c.date >= m.date
LEFT JOIN daily_nav d ON c.amfi_code = d.amfi_code AND c.date = d.date
