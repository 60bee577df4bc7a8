-- The last NAV against the daily NAV at the start of each horizon.
SELECT amfi_code, as_of_date, nav,
    100 * (max(growth) FILTER (months = 1) - 1) AS return_1m,
    100 * (max(growth) FILTER (months = 3) - 1) AS return_3m,
    100 * (max(growth) FILTER (months = 6) - 1) AS return_6m,
    100 * (max(growth) FILTER (months = 12) - 1) AS return_1y,
    100 * (cbrt(max(growth) FILTER (months = 36)) - 1) AS return_3y,
    100 * (pow(max(growth) FILTER (months = 60), 0.2) - 1) AS return_5y
FROM (
    SELECT e.*, e.nav / d.nav AS growth
    FROM (
        SELECT amfi_code, max(date) AS as_of_date, arg_max(nav, date) AS nav, unnest([1, 3, 6, 12, 36, 60]) AS months
        FROM observations GROUP BY amfi_code
    ) e
    LEFT JOIN daily_nav d ON d.amfi_code = e.amfi_code AND d.date = (as_of_date - to_months(months))::DATE
)
GROUP BY amfi_code, as_of_date, nav
