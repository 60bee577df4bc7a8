-- The listed funds with their latest figures.
SELECT row_number() OVER (ORDER BY amfi_code) AS fund_id, amfi_code, scheme_name AS fund_name, fund_house, category,
    subcategory, risk_grade, expense_ratio, aum
FROM listed_funds
LEFT JOIN (
    SELECT amfi_code,
        last(expense_ratio ORDER BY as_of_date, line_no) FILTER (expense_ratio IS NOT NULL) AS expense_ratio,
        last(aum ORDER BY as_of_date, line_no) FILTER (aum IS NOT NULL) AS aum
    FROM performance_rows WHERE as_of_date IS NOT NULL GROUP BY amfi_code
) USING (amfi_code)
