-- Mean and deviation of each listed fund's daily NAV per month.
SELECT amfi_code, year(date)::INT AS year, month(date)::INT AS month, avg(nav) AS avg_nav,
    stddev_samp(nav) AS nav_volatility
FROM daily_nav SEMI JOIN listed_funds USING (amfi_code)
GROUP BY ALL
