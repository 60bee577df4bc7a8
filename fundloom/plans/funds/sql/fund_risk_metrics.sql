-- Risk figures over all daily returns, the zeros of filled days included.
SELECT amfi_code, count(*) AS n_returns, avg(move) * 365 AS annual_return, stddev_samp(move)
    * sqrt(365) AS annual_volatility,
    annual_return / nullif(annual_volatility, 0) AS sharpe_ratio,
    0 - list(move ORDER BY move)[ceil(count(*) / 20)::BIGINT] AS var_95
FROM daily_returns WHERE move IS NOT NULL GROUP BY amfi_code HAVING count(*) >= 30
