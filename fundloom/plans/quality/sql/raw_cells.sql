-- One row per raw value; an empty dataset gives one row without a line per column.
SELECT dataset, line_no, generate_subscripts(column_names, 1)::INT AS column_no, unnest(column_names) AS column_name,
    unnest(cells) AS value
FROM raw_columns LEFT JOIN raw_rows USING (dataset)
