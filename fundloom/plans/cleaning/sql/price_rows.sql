-- Every raw price row, typed.
SELECT line_no, as_code(amfi_code) AS amfi_code, as_date(value_date) AS date, as_number(nav) AS nav,
    as_written(source_label) AS source_label
FROM nav_history
