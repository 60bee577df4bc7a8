-- Each holding's totals at its fund's last price.
SELECT *, units_held * nav AS market_value
FROM (
    SELECT investor_id, amfi_code, sum(if(direction > 0, amount, 0)) AS invested,
        sum(if(direction < 0, amount, 0)) AS redeemed,
        round(sum((direction * units)::DECIMAL(38, 9)), 4)::DOUBLE AS units_held
    FROM trades GROUP BY ALL
)
LEFT JOIN (SELECT amfi_code, arg_max(nav, date) AS nav FROM observations GROUP BY amfi_code) USING (amfi_code)
