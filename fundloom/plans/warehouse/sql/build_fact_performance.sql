-- The performance rows, numbered by arrival and flagged.
SELECT row_number() OVER (ORDER BY line_no) AS performance_id, amfi_code,
    strftime(as_of_date, '%Y%m%d')::INT AS date_id,
    return_1m, return_3m, return_6m, return_1y, return_3y, return_5y, expense_ratio, aum,
    (expense_ratio IS NULL OR NOT has_all_returns)::INT AS anomaly_flag
FROM performance_rows
