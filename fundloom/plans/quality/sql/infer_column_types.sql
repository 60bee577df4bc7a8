-- Each raw column's type by what all of its distinct values have in common.
SELECT dataset, column_no, column_name,
    CASE WHEN NOT bool_and(is_row) OR count(as_number(value)) < count(value) THEN 'text'
        WHEN count(*) FILTER (regexp_full_match(trimmed(value), '[+-]?\d+')) = count(*) THEN 'integer'
        ELSE 'float' END AS inferred_type
FROM (SELECT DISTINCT * EXCLUDE (line_no), line_no IS NOT NULL AS is_row FROM raw_cells)
GROUP BY ALL
