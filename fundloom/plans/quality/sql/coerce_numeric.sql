-- The numeric columns with their ranges.
SELECT dataset, column_name AS role, count(number) AS n_numbers, count(value) FILTER (number IS NULL) AS n_unreadable,
    min(number) AS lowest, max(number) AS highest
FROM (
    SELECT *, as_number(value) AS number FROM raw_cells
    WHERE regexp_full_match(column_name, 'nav|amount|units|price|aum|return_..') AND line_no IS NOT NULL
)
GROUP BY ALL
