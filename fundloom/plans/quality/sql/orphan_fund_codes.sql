-- The codes in use that the master lacks.
SELECT dataset, amfi_code, count(*) AS n_rows, min(line_no) AS first_line
FROM (
    SELECT 'nav_history' AS dataset, amfi_code, line_no FROM price_rows
    UNION ALL SELECT 'investor_transactions', amfi_code, line_no FROM transaction_rows
    UNION ALL SELECT 'scheme_performance', amfi_code, line_no FROM performance_rows
) ANTI JOIN listed_funds USING (amfi_code)
WHERE amfi_code IS NOT NULL GROUP BY ALL
