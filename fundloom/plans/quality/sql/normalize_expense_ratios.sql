-- Each raw ratio beside what cleaning made of it.
SELECT as_written(r.expense_ratio) AS raw_value, p.expense_ratio,
    CASE WHEN p.expense_ratio IS NOT NULL THEN if(stated > 2.5, 'rescaled', 'kept')
        WHEN stated IS NOT NULL THEN 'out_of_band'
        WHEN as_written(r.expense_ratio) IS NOT NULL THEN 'unreadable' ELSE 'missing' END AS treatment,
    count(*) AS n_rows
FROM scheme_performance r JOIN performance_rows p USING (line_no) GROUP BY ALL
