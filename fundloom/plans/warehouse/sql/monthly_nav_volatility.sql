-- The twenty most volatile fund-months.
SELECT * EXCLUDE (avg_nav) FROM listed_fund_months
ORDER BY round(ln(1 + nav_volatility), 11) DESC NULLS LAST, amfi_code, year, month LIMIT 20
