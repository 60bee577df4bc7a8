-- Every trade and every price joined to each month end from its own on.
WITH month_ends AS (
    SELECT last_day(unnest(generate_series(date_trunc('month', min(transaction_date)), max(transaction_date),
        INTERVAL 1 MONTH))) AS month_end
    FROM trades
), held AS (
    SELECT investor_id, amfi_code, month_end, round(sum((direction * units)::DECIMAL(38, 9)), 4)::DOUBLE AS size,
        sum(if(last_day(transaction_date) = month_end AND direction > 0, amount, 0)) AS paid,
        sum(if(last_day(transaction_date) = month_end AND direction < 0, amount, 0)) AS received
    FROM trades JOIN month_ends ON transaction_date <= month_end GROUP BY ALL
), month_prices AS (
    SELECT amfi_code, month_end, arg_max(nav, date) AS nav
    FROM observations JOIN month_ends ON date <= month_end GROUP BY ALL
), totals AS (
    SELECT investor_id, month_end, count(*) FILTER (size > 0) AS n_holdings,
        count(*) FILTER (size > 0 AND nav IS NULL) AS n_unpriced, sum(paid) AS invested, sum(received) AS redeemed,
        coalesce(sum(size * nav) FILTER (size > 0), 0) AS closing_value
    FROM held LEFT JOIN month_prices USING (amfi_code, month_end) GROUP BY ALL
)
SELECT investor_id, month_end, n_holdings, n_unpriced, coalesce(lag(closing_value) OVER months, 0) AS opening_value,
    invested, redeemed, closing_value,
    if(n_unpriced + coalesce(lag(n_unpriced) OVER months, 0) = 0,
        closing_value + redeemed - coalesce(lag(closing_value) OVER months, 0) - invested, NULL) AS gain
FROM totals
WINDOW months AS (PARTITION BY investor_id ORDER BY month_end)
