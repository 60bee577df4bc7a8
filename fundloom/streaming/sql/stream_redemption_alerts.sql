-- Each day's redemptions, joined to those of the 30 days before.
WITH days AS (
    SELECT amfi_code, transaction_date AS date, count(*) AS n, sum(amount::DECIMAL(38, 9)) AS amount
    FROM clean_transactions WHERE transaction_type = 'REDEMPTION' GROUP BY ALL
)
SELECT d.amfi_code, d.date, d.n AS n_redemptions, round(d.amount, 2)::DOUBLE AS redeemed_amount,
    round(sum(p.amount), 2)::DOUBLE AS prior_amount
FROM days d JOIN days p ON d.amfi_code = p.amfi_code AND d.date - p.date BETWEEN 1 AND 30
GROUP BY ALL HAVING sum(p.n) >= 5 AND redeemed_amount > prior_amount
