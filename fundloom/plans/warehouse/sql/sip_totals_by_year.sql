-- The SIP amount of each year with a transaction.
SELECT year(transaction_date)::INT AS year, coalesce(sum(amount) FILTER (transaction_type = 'SIP'), 0) AS total_sip
FROM clean_transactions GROUP BY ALL ORDER BY ALL
