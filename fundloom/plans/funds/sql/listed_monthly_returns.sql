-- The month-end returns of listed funds, with their house and category.
SELECT amfi_code, fund_house, category, date, nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS move
FROM daily_nav JOIN listed_funds USING (amfi_code) WHERE date = last_day(date)
QUALIFY move IS NOT NULL
