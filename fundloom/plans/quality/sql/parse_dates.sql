-- The date columns by pattern of spelling.
SELECT dataset, regexp_replace(regexp_replace(value, '\d', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS spelling,
    count(*) AS n_rows, count(date) AS n_dates, min(date) AS first_date, max(date) AS last_date
FROM (SELECT *, as_date(value) AS date FROM raw_cells WHERE column_name LIKE '%date' AND line_no IS NOT NULL)
GROUP BY ALL
