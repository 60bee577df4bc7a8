-- Each column's type by what all of its values have in common.
SELECT file_id, column_no, header,
    CASE WHEN count(record_no) = 0 OR count(as_number(value)) < count(value) THEN 'text'
        WHEN count(*) FILTER (regexp_full_match(trimmed(value), '[+-]?\d+')) = count(*) THEN 'integer'
        ELSE 'float' END AS inferred_type,
    count(record_no) - count(value) AS n_missing
FROM (
    SELECT file_id, column_no, header, record_no, record[column_no] AS text, as_written(text) AS value
    FROM delivered_columns LEFT JOIN delivered_records USING (file_id)
)
GROUP BY ALL
