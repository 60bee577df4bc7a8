-- The amount redeemed per month.
SELECT year(transaction_date)::INT AS year, month(transaction_date)::INT AS month, fsum(amount) AS redemption_total
FROM clean_transactions WHERE transaction_type = 'REDEMPTION' GROUP BY ALL ORDER BY ALL
