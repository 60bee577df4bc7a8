-- Each delivered performance record, joined to its file's return columns.
SELECT delivery_id, record_no, coalesce(column_no, 0) AS column_no, as_code(code_text) AS amfi_code,
    CASE WHEN stated BETWEEN 0.001 AND 2.5 THEN stated WHEN stated BETWEEN 2.5
        AND 100 THEN stated / 100 END AS expense_ratio,
    if(count(as_number(return_text)) OVER same_record < count(header) OVER same_record,
        'non-numeric return values present', 'ok') AS performance_note,
    header AS return_name, as_number(return_text) AS return_value
FROM (
    SELECT r.file_id, delivery_id, record_no, column_no, header, record[column_no] AS return_text,
        record[list_position(headers, 'amfi_code')] AS code_text,
        replace(record[places['expense_ratio']], '%', '') AS bare_ratio, as_number(bare_ratio) AS stated
    FROM delivered_records r
    LEFT JOIN delivered_columns c
        ON c.file_id = r.file_id AND column_no <> places['expense_ratio'] AND regexp_matches(lower(header), '%|return')
    WHERE file_name = 'scheme_performance.csv' AND places['expense_ratio'] IS NOT NULL
)
WINDOW same_record AS (PARTITION BY file_id, record_no)
