-- Each fund's monthly flows, netted in decimals.
SELECT * EXCLUDE (net, n_investors), round(net, 2)::DOUBLE AS net_flow,
    round(sum(net) OVER (PARTITION BY amfi_code ORDER BY year, month), 2)::DOUBLE AS cumulative_net_flow, n_investors
FROM (
    SELECT amfi_code, year(transaction_date)::INT AS year, month(transaction_date)::INT AS month,
        sum(if(transaction_type = 'SIP', amount, 0)) AS sip_amount,
        sum(if(transaction_type = 'LUMPSUM', amount, 0)) AS lumpsum_amount,
        sum(if(transaction_type = 'REDEMPTION', amount, 0)) AS redemption_amount,
        sum(if(transaction_type = 'REDEMPTION', -amount, amount)::DECIMAL(38, 9)) AS net,
        count(DISTINCT investor_id) AS n_investors
    FROM clean_transactions WHERE amfi_code IS NOT NULL AND transaction_type <> 'UNKNOWN' GROUP BY ALL
)
