-- The valid transactions.
SELECT * FROM transaction_rows WHERE transaction_date IS NOT NULL AND amount > 0 AND transaction_type IS NOT NULL
