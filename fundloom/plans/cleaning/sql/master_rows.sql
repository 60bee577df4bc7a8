-- Every row of the master, with missing values as nulls.
SELECT line_no, as_code(amfi_code) AS amfi_code, as_written(scheme_name) AS scheme_name,
    as_written(fund_house) AS fund_house, as_written(category) AS category,
    as_written(subcategory) AS subcategory, as_written(risk_grade) AS risk_grade
FROM fund_master
