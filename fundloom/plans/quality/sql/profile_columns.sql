-- What each raw column holds.
SELECT dataset, column_no, column_name, sum(n)::BIGINT AS n_rows, sum(if(value IS NULL, n, 0))::BIGINT AS n_missing,
    sum(if(as_number(value) IS NULL, 0, n))::BIGINT AS n_numbers,
        sum(if(as_date(value) IS NULL, 0, n))::BIGINT AS n_dates
FROM (SELECT dataset, column_no, column_name, value, count(line_no) AS n FROM raw_cells GROUP BY ALL)
GROUP BY ALL
