-- Every value of every readable file, and what is wrong with each of the others.
SELECT file_id, record_no, column_no, header, as_written(text) AS value, NULL::VARCHAR AS problem
FROM (SELECT *, record[column_no] AS text FROM delivered_columns JOIN delivered_records USING (file_id))
UNION ALL
SELECT file_id, 0, 0, NULL, NULL, problem FROM delivered_files WHERE NOT readable
