-- Each transaction with the observation in force.
SELECT t.line_no, t.amfi_code, transaction_date, o.date AS nav_date, nav, amount / nav AS implied_units,
    price / nav - 1 AS price_gap
FROM clean_transactions t ASOF LEFT JOIN observations o ON t.amfi_code = o.amfi_code AND t.transaction_date >= o.date
