-- Each house's mean expense ratio over performance rows.
SELECT fund_house, favg(expense_ratio) AS avg_expense_ratio
FROM performance_rows JOIN listed_funds USING (amfi_code) GROUP BY ALL ORDER BY 2 NULLS FIRST, 1 NULLS FIRST
