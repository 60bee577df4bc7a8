-- For each role, the column that matches its earliest keyword, the leftmost of several.
WITH roles(kind, role, required, keywords) AS (VALUES
    ('master', 'amfi_code', false, ['amfi', 'scheme code', 'scheme_code', 'code']),
    ('master', 'fund_house', false, ['fund house', 'asset management company', 'amc']),
    ('master', 'category', false, ['category']),
    ('master', 'subcategory', false, ['sub category', 'subcategory', 'sub-category']),
    ('master', 'risk_grade', false, ['risk grade', 'risk']),
    ('history', 'amfi_code', true, ['amfi', 'scheme code', 'scheme_code', 'code']),
    ('history', 'date', true, ['date']),
    ('history', 'nav', true, ['nav', 'net asset value']),
    ('transactions', 'transaction_date', true, ['date']),
    ('transactions', 'amount', true, ['amount', 'folio value']),
    ('transactions', 'transaction_type', true, ['transaction_type', 'transaction type', 'type']),
    ('transactions', 'kyc_status', false, ['kyc']),
    ('transactions', 'state', false, ['state', 'region']),
    ('transactions', 'amfi_code', false, ['amfi', 'fund code', 'scheme code', 'scheme_code', 'code']),
    ('transactions', 'investor_id', false, ['investor', 'client_id']),
    ('performance', 'expense_ratio', true, ['expense_ratio', 'expense ratio', 'expense'])
), bound AS (
    SELECT file_id, kind, role, required,
        first(column_no ORDER BY keyword_no, column_no) FILTER (contains(lower(header), keyword)) AS column_no
    FROM delivered_columns
    JOIN (SELECT *, generate_subscripts(keywords, 1) AS keyword_no, unnest(keywords) AS keyword FROM roles) USING (kind)
    GROUP BY ALL
)
SELECT bound.*, header, count(column_no) OVER (PARTITION BY file_id, column_no) > 1 AS shared
FROM bound LEFT JOIN delivered_columns USING (file_id, column_no)
