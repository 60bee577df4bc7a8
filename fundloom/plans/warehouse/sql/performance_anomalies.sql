-- Each code's rows that lack a return or an expense ratio.
SELECT amfi_code, count(line_no) AS anomaly_count
FROM performance_rows WHERE expense_ratio IS NULL OR NOT has_all_returns GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST
