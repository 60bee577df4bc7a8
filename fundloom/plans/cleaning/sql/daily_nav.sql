-- Each fund's calendar, joined to its observations, which are then carried forward.
SELECT amfi_code, date, last_value(nav IGNORE NULLS) OVER so_far AS nav,
    max(date) FILTER (nav IS NOT NULL) OVER so_far AS observed_on, source_label
FROM (
    SELECT amfi_code, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM observations GROUP BY amfi_code
)
LEFT JOIN observations USING (amfi_code, date)
WINDOW so_far AS (PARTITION BY amfi_code ORDER BY date)
