-- The fund-days with conflicting quotes.
SELECT amfi_code, date, count(*) AS n_quotes, first(nav ORDER BY line_no) AS first_nav,
    last(nav ORDER BY line_no) AS final_nav, final_nav / first_nav - 1 AS revision
FROM quotes GROUP BY amfi_code, date HAVING count(DISTINCT nav) > 1
