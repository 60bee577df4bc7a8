-- Every pair of a house, tried one by one.
SELECT a.fund_house, a.amfi_code AS code_a, b.amfi_code AS code_b, count(*) AS n_months,
    corr(a.move, b.move) AS correlation
FROM listed_monthly_returns a
JOIN listed_monthly_returns b ON a.fund_house = b.fund_house AND a.date = b.date AND a.amfi_code < b.amfi_code
GROUP BY ALL
HAVING n_months >= 12 AND min(a.move) < max(a.move) AND min(b.move) < max(b.move) AND correlation >= 0.9
