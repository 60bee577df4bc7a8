-- Each fund's regression on its category's median.
SELECT amfi_code, category, n_months, if(abs(a) <= 1e-12, 0, a) AS alpha, if(abs(b) <= 1e-12, 0, b) AS beta,
    if(r <= 1e-12, 0, r) AS r_squared
FROM (
    SELECT amfi_code, category, count(*) AS n_months, count(DISTINCT benchmark) > 1 AS varies,
        if(varies, regr_intercept(move, benchmark), NULL) AS a, if(varies, regr_slope(move, benchmark), NULL) AS b,
        if(varies AND count(DISTINCT move) > 1, corr(move, benchmark) ** 2, NULL) AS r
    FROM (
        SELECT *, median(move) OVER (PARTITION BY category, date) AS benchmark
        FROM listed_monthly_returns WHERE category IS NOT NULL
    )
    GROUP BY amfi_code, category
)
WHERE n_months >= 12
