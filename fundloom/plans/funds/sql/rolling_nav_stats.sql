-- Figures over each day and the 29 before it.
SELECT amfi_code, date, avg(nav) OVER recent AS avg_nav_30d,
    nav / lag(nav, 30) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS return_30d,
    stddev_samp(move) OVER recent AS volatility_30d
FROM daily_returns
WINDOW recent AS (PARTITION BY amfi_code ORDER BY date ROWS 29 PRECEDING)
QUALIFY count(move) OVER recent = 30
