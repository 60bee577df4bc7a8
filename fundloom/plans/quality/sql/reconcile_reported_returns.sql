-- Reported one-year returns against the daily NAV at both ends of the year.
SELECT line_no, amfi_code, as_of_date, return_1y AS reported_1y, computed_1y,
    round(abs(return_1y - computed_1y), 6) > 1 AS mismatch
FROM performance_rows
JOIN (
    SELECT amfi_code, date AS as_of_date,
        100 * (nav / lag(nav, date - (date - INTERVAL 1 YEAR)::DATE) OVER days - 1) AS computed_1y
    FROM daily_nav WINDOW days AS (PARTITION BY amfi_code ORDER BY date)
) USING (amfi_code, as_of_date)
WHERE return_1y IS NOT NULL AND computed_1y IS NOT NULL
