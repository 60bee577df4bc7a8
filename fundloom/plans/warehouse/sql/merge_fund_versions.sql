-- The master rows that differ from their code's row before.
SELECT amfi_code, (row_number() OVER arrival)::INT AS version, scheme_name, fund_house, category, subcategory,
    risk_grade,
    line_no AS from_line, lead(line_no) OVER arrival AS to_line, lead(line_no) OVER arrival IS NULL AS is_current
FROM (
    SELECT *, [scheme_name, fund_house, category, subcategory, risk_grade] AS attributes
    FROM master_rows WHERE amfi_code IS NOT NULL
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY amfi_code ORDER BY line_no)
)
WINDOW arrival AS (PARTITION BY amfi_code ORDER BY line_no)
