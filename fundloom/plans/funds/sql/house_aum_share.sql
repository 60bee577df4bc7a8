-- Each house's month-end assets as a share of all.
SELECT year, month, fund_house, count(*) AS n_funds, sum(aum) AS total_aum,
    sum(aum) / sum(sum(aum)) OVER (PARTITION BY year, month) AS market_share
FROM (
    SELECT amfi_code, year(as_of_date)::INT AS year, month(as_of_date)::INT AS month, arg_max(aum, as_of_date) AS aum
    FROM aum_points GROUP BY ALL
) JOIN listed_funds USING (amfi_code)
WHERE aum > 0 GROUP BY year, month, fund_house
