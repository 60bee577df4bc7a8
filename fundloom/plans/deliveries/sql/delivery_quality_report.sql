-- Each finding as a query of its own.
WITH chosen AS (
    SELECT delivery_id, kind, file_id,
        file_id IN (SELECT file_id FROM bind_column_roles WHERE role = 'amfi_code' AND column_no > 0) AS has_codes,
        file_id IN (SELECT file_id FROM bind_column_roles WHERE role = 'fund_house' AND column_no > 0) AS has_house
    FROM delivered_files WHERE readable
    QUALIFY row_number() OVER (PARTITION BY delivery_id, kind ORDER BY file_name DESC, file_id DESC) = 1
), codes AS (
    SELECT DISTINCT file_id, as_code(text) AS code
    FROM (SELECT file_id, record[places['amfi_code']] AS text FROM delivered_records) WHERE code IS NOT NULL
), folders AS (
    SELECT delivery_id, has_csv, m.file_id AS master, h.file_id AS history, m.has_house, m.has_codes,
        h.has_codes AS history_codes
    FROM (SELECT delivery_id, bool_or(file_name LIKE '%.csv') AS has_csv FROM delivery_files GROUP BY ALL)
    LEFT JOIN (SELECT * FROM chosen WHERE kind = 'master') m USING (delivery_id)
    LEFT JOIN (SELECT * FROM chosen WHERE kind = 'history') h USING (delivery_id)
), flaws(file_id, finding, n, detail) AS (
    SELECT file_id, 'missing_values', count(*), string_agg(header, ', ' ORDER BY column_no)
    FROM infer_file_schemas WHERE n_missing > 0 GROUP BY file_id
    UNION ALL
    SELECT file_id, 'duplicate_rows',
        count(*) - count(DISTINCT [as_written(cell) FOR cell IN list_resize(record, len(headers))]) AS n, NULL
    FROM delivered_records GROUP BY file_id HAVING n > 0
    UNION ALL SELECT file_id, 'unreadable', NULL, NULL FROM delivered_files WHERE NOT readable
    UNION ALL SELECT file_id, 'empty', NULL, NULL FROM delivered_files WHERE len(records) = 0
    UNION ALL SELECT file_id, 'duplicate_headers', NULL, NULL FROM delivered_files
        WHERE list_unique(headers) < len(headers)
), notes(delivery_id, finding, n) AS (
    SELECT delivery_id, 'unique_codes', (SELECT count(*) FROM codes WHERE file_id = master) FROM folders WHERE has_codes
    UNION ALL
    SELECT delivery_id, 'codes_missing', count(listed.code) - count(priced.code)
    FROM folders LEFT JOIN codes listed ON listed.file_id = master
    LEFT JOIN codes priced ON priced.file_id = history AND priced.code = listed.code
    WHERE has_codes AND history_codes GROUP BY delivery_id
    UNION ALL SELECT delivery_id, 'no_csv', NULL FROM folders WHERE NOT has_csv
    UNION ALL SELECT delivery_id, 'no_master', NULL FROM folders WHERE has_csv AND master IS NULL
    UNION ALL SELECT delivery_id, 'codes_unchecked', NULL FROM folders WHERE master IS NULL AND history IS NOT NULL
    UNION ALL SELECT delivery_id, 'no_house_column', NULL FROM folders WHERE NOT has_house
    UNION ALL SELECT delivery_id, 'no_code_column', NULL FROM folders WHERE NOT has_codes
    UNION ALL SELECT delivery_id, 'no_history_code_column', NULL FROM folders WHERE has_codes AND NOT history_codes
)
SELECT delivery_id, file_name AS subject, coalesce(finding, 'clean') AS finding, n, detail
FROM delivered_files LEFT JOIN flaws USING (file_id)
UNION ALL
SELECT delivery_id, '', finding, n, NULL FROM notes
