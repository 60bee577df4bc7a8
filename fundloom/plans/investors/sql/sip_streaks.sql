-- Payments grouped by the number of breaks before them.
WITH payments AS (
    SELECT investor_id, amfi_code, amount, date_trunc('month', transaction_date)::DATE AS paid,
        datediff('month', lag(paid) OVER (PARTITION BY investor_id, amfi_code ORDER BY paid), paid) > 1 AS after_break
    FROM clean_transactions WHERE transaction_type = 'SIP' AND investor_id IS NOT NULL AND amfi_code IS NOT NULL
)
SELECT investor_id, amfi_code, min(paid) AS first_month, max(paid) AS last_month, count(DISTINCT paid)::INT AS n_months,
    count(*) AS n_payments, sum(amount) AS total_amount,
    breaks < max(breaks) OVER (PARTITION BY investor_id, amfi_code) AS resumed
FROM (SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY investor_id, amfi_code ORDER BY paid) AS breaks
    FROM payments)
GROUP BY investor_id, amfi_code, breaks
