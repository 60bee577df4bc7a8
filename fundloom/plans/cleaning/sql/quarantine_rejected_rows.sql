-- The raw rows that are no observation or valid transaction, with the reason.
SELECT 'nav_history' AS dataset, line_no,
    CASE WHEN amfi_code IS NULL THEN 'no_code' WHEN date IS NULL THEN 'no_date' WHEN nav IS NULL THEN 'no_number'
        WHEN nav <= 0 THEN 'not_positive' ELSE 'superseded' END AS reason
FROM price_rows ANTI JOIN observations USING (line_no)
UNION ALL
SELECT 'investor_transactions', line_no,
    CASE WHEN transaction_date IS NULL THEN 'no_date' WHEN transaction_type IS NULL THEN 'no_type'
        WHEN amount IS NULL THEN 'no_number' ELSE 'not_positive' END
FROM transaction_rows ANTI JOIN clean_transactions USING (line_no)
