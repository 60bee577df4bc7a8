-- Groups of like transactions.
SELECT investor_id, amfi_code, transaction_date, transaction_type, amount, count(*) AS n_rows,
    min(line_no) AS first_line, max(line_no) AS last_line, sum(amount) - min(amount) AS excess_amount
FROM clean_transactions WHERE investor_id IS NOT NULL AND amfi_code IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
