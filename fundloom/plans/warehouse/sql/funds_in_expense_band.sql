-- Each code's lowest accepted expense ratio.
SELECT amfi_code, min(expense_ratio) AS expense_ratio, count(expense_ratio) AS performance_rows
FROM performance_rows GROUP BY ALL HAVING count(expense_ratio) > 0 ORDER BY 2, 1 NULLS FIRST
