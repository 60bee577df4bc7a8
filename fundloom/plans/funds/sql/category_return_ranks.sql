-- Each fund's last return of a month among those of its category.
SELECT *, rank() OVER (PARTITION BY category, year, month ORDER BY return_1y DESC) AS return_rank,
    count(*) OVER peers AS n_funds, (1 + 4 * (return_rank - 1) // n_funds)::INT AS quartile,
    median(return_1y) OVER peers AS category_median
FROM (
    SELECT amfi_code, year(as_of_date)::INT AS year, month(as_of_date)::INT AS month, category,
        last(return_1y ORDER BY as_of_date, p.line_no) AS return_1y
    FROM performance_rows p JOIN listed_funds USING (amfi_code)
    WHERE as_of_date IS NOT NULL AND return_1y IS NOT NULL AND category IS NOT NULL GROUP BY ALL
)
WINDOW peers AS (PARTITION BY category, year, month)
