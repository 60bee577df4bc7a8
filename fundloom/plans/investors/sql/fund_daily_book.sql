-- The daily NAV with the running total of units in force.
SELECT d.amfi_code, d.date, nav, coalesce(round(units, 4)::DOUBLE, 0) AS units_outstanding, units_outstanding
    * nav AS book_value
FROM daily_nav d
ASOF LEFT JOIN (
    SELECT DISTINCT amfi_code, transaction_date,
        sum((direction * units)::DECIMAL(38, 9)) OVER (PARTITION BY amfi_code ORDER BY transaction_date) AS units
    FROM trades
) t ON d.amfi_code = t.amfi_code AND d.date >= t.transaction_date
