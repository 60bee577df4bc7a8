-- Purchases by their investor's first month and the months since.
WITH purchases AS (
    SELECT *, date_trunc('month', min(transaction_date) OVER (PARTITION BY investor_id))::DATE AS cohort_month
    FROM clean_transactions WHERE transaction_type IN ('SIP', 'LUMPSUM') AND investor_id IS NOT NULL
)
SELECT cohort_month, datediff('month', cohort_month, transaction_date)::INT AS months_since,
    count(DISTINCT investor_id) AS active_investors, cohort_size, active_investors / cohort_size AS retention,
    sum(amount) AS purchase_amount
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT investor_id) AS cohort_size FROM purchases GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
