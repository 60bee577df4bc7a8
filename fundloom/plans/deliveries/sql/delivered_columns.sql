-- The columns of readable files.
SELECT file_id, kind, generate_subscripts(headers, 1)::INT AS column_no, unnest(headers) AS header FROM delivered_files
