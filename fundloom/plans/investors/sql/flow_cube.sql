-- A plain cube with a distinct count.
SELECT grouping(category, state, year)::INT AS rolled_up, category, state, year, count(*) AS n_transactions,
    coalesce(sum(amount) FILTER (transaction_type IN ('SIP', 'LUMPSUM')), 0) AS purchase_amount,
    coalesce(sum(amount) FILTER (transaction_type = 'REDEMPTION'), 0) AS redemption_amount,
    count(DISTINCT investor_id) AS n_investors
FROM (SELECT *, year(transaction_date)::INT AS year FROM clean_transactions) LEFT JOIN listed_funds USING (amfi_code)
GROUP BY CUBE (category, state, year)
