-- The data records of readable files, with the place of each role.
SELECT file_id, delivery_id, file_name, headers, places, generate_subscripts(records, 1) AS record_no,
    unnest(records) AS record
FROM delivered_files
LEFT JOIN (SELECT file_id, map(list(role), list(column_no)) AS places FROM bind_column_roles
    GROUP BY file_id) USING (file_id)
