-- Each listed fund's mean NAV per month.
SELECT * EXCLUDE (nav_volatility) FROM listed_fund_months ORDER BY ALL
