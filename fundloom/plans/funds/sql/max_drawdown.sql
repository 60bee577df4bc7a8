-- The deepest fall, with its peak and recovery looked up afterwards.
WITH worst AS (
    SELECT *, 1 - nav / peak AS fall
    FROM (SELECT *, max(nav) OVER (PARTITION BY amfi_code ORDER BY date) AS peak FROM observations)
    QUALIFY row_number() OVER (PARTITION BY amfi_code ORDER BY fall DESC, date) = 1
)
SELECT w.amfi_code, w.fall AS max_drawdown, min(o.date) AS peak_date, if(w.fall > 0, w.date, NULL) AS trough_date,
    min(o.date) FILTER (o.date > w.date) AS recovery_date
FROM worst w LEFT JOIN observations o ON o.amfi_code = w.amfi_code AND o.nav >= w.peak AND w.fall > 0
GROUP BY ALL
