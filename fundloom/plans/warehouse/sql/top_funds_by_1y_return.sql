-- The ten best mean one-year returns.
SELECT amfi_code, favg(return_1y) AS avg_1y_return
FROM performance_rows GROUP BY ALL ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST LIMIT 10
