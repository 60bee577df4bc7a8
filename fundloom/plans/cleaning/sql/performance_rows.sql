-- Every raw performance row, typed.
SELECT *, CASE WHEN scaled BETWEEN 0.001 AND 2.5 THEN scaled END AS expense_ratio,
    list_count([return_1m, return_3m, return_6m, return_1y, return_3y, return_5y]) = 6 AS has_all_returns
FROM (
    SELECT line_no, as_code(amfi_code) AS amfi_code, as_date(as_of_date) AS as_of_date, as_number(aum) AS aum,
        as_number(return_1m) AS return_1m, as_number(return_3m) AS return_3m, as_number(return_6m) AS return_6m,
        as_number(return_1y) AS return_1y, as_number(return_3y) AS return_3y, as_number(return_5y) AS return_5y,
        as_number(bare_ratio) AS stated, CASE WHEN stated > 2.5
            AND stated <= 100 THEN stated / 100 ELSE stated END AS scaled
    FROM (SELECT *, replace(expense_ratio, '%', '') AS bare_ratio FROM scheme_performance)
)
