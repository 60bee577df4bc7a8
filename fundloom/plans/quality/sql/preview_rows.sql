-- The cells of each dataset's first five rows.
SELECT dataset, row_no, unnest(column_names) AS column_name, unnest(cells) AS value
FROM (SELECT *, (row_number() OVER (PARTITION BY dataset ORDER BY line_no))::INT AS row_no FROM raw_rows)
JOIN raw_columns USING (dataset)
WHERE row_no <= 5
