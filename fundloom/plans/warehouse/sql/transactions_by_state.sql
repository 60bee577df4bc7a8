-- Number and amount of valid transactions per state.
SELECT state, count(line_no) AS transaction_count, fsum(amount) AS total_amount
FROM clean_transactions GROUP BY ALL ORDER BY total_amount DESC, state NULLS FIRST
