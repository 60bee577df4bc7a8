-- Each file's shape beside the types of its columns, with the first values picked from the list of its records.
SELECT file_id, delivery_id, dataset, len(records) AS n_rows, len(headers)::INT AS n_columns,
    coalesce(column_no, 0) AS column_no, header, inferred_type, as_written(v1) AS value_1, as_written(v2) AS value_2,
    as_written(v3) AS value_3, as_written(v4) AS value_4, as_written(v5) AS value_5
FROM (
    SELECT *, records[1][column_no] AS v1, records[2][column_no] AS v2, records[3][column_no] AS v3,
        records[4][column_no] AS v4, records[5][column_no] AS v5
    FROM delivered_files LEFT JOIN infer_file_schemas USING (file_id)
)
