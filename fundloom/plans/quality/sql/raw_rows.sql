-- The rows of all raw datasets as lists of values, null where missing.
SELECT dataset, line_no, [as_written(cell) FOR cell IN cells] AS cells
FROM (
    SELECT 'fund_master' AS dataset, line_no, [*COLUMNS(* EXCLUDE (line_no))] AS cells FROM fund_master
    UNION ALL SELECT 'investor_transactions', line_no, [*COLUMNS(* EXCLUDE (line_no))] FROM investor_transactions
    UNION ALL SELECT 'nav_history', line_no, [*COLUMNS(* EXCLUDE (line_no))] FROM nav_history
    UNION ALL SELECT 'scheme_performance', line_no, [*COLUMNS(* EXCLUDE (line_no))] FROM scheme_performance
)
