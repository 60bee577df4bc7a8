-- Each CSV file's place, kind and shape.
SELECT file_id, delivery_id, (row_number() OVER (PARTITION BY delivery_id ORDER BY file_name, file_id))::INT AS file_no,
    dataset, kind, readable, len(records) AS n_rows, len(headers)::INT AS n_columns
FROM delivered_files
