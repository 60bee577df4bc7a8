-- Every performance row with its flags.
SELECT line_no, amfi_code, expense_ratio, coalesce(scaled NOT BETWEEN 0.001 AND 2.5, false) AS expense_ratio_flag,
    CASE WHEN has_all_returns THEN 'ok' ELSE 'non-numeric return values present' END AS performance_note,
    return_1m, return_3m, return_6m, return_1y, return_3y, return_5y
FROM performance_rows
