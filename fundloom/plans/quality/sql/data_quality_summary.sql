-- A line per dataset and two on the master's codes.
WITH sizes AS (
    SELECT dataset, count(line_no) AS n_rows, count(line_no) - count(DISTINCT cells) AS n_copies
    FROM raw_columns LEFT JOIN raw_rows USING (dataset) GROUP BY dataset
), holes AS (
    SELECT dataset, 'Missing values present in ' || count(*) || ' column(s): '
        || string_agg(column_name, ', ' ORDER BY column_no) AS missing
    FROM (SELECT DISTINCT dataset, column_no, column_name FROM raw_cells WHERE value IS NULL AND line_no IS NOT NULL)
    GROUP BY dataset
)
SELECT (row_number() OVER (ORDER BY dataset))::INT AS report_line,
    dataset || ': ' || coalesce(nullif(concat_ws(', ', if(n_rows = 0, 'Empty dataset', NULL), missing,
        nullif(n_copies, 0) || ' duplicate row(s)'), ''), 'no obvious anomalies detected.') AS message
FROM sizes LEFT JOIN holes USING (dataset)
UNION ALL
SELECT 5, 'Detected ' || count(*) || ' unique AMFI/scheme codes in fund_master.' FROM listed_funds
UNION ALL
SELECT 6, if(count(*) = 0, 'All AMFI codes in fund_master exist in nav_history.',
    count(*) || ' AMFI codes from fund_master are missing in nav_history.')
FROM codes_missing_nav
