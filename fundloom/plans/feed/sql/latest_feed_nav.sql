-- Each fund's two newest feed prices.
SELECT amfi_code, dates[1] AS nav_date, navs[1] AS nav, dates[2] AS previous_date, navs[2] AS previous_nav,
    navs[1] / navs[2] - 1 AS nav_change
FROM (
    SELECT amfi_code, list(date ORDER BY date DESC) AS dates, list(nav ORDER BY date DESC) AS navs
    FROM feed_observations GROUP BY amfi_code
)
