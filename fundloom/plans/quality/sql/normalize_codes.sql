-- The raw codes that are not codes as they stand.
SELECT dataset, value AS raw_code, as_code(value) AS amfi_code, count(*) AS n_rows
FROM raw_cells WHERE column_name = 'amfi_code' AND value <> trimmed(value) GROUP BY ALL
