-- The size and flaws of each raw dataset.
SELECT dataset, count(line_no) AS n_rows, len(column_names)::INT AS n_columns,
    count(line_no) - count(DISTINCT cells) AS n_duplicates,
    (SELECT count(DISTINCT column_no)::INT FROM raw_cells c
     WHERE c.dataset = d.dataset AND value IS NULL AND line_no IS NOT NULL) AS n_incomplete_columns
FROM raw_columns d LEFT JOIN raw_rows USING (dataset) GROUP BY dataset, column_names
