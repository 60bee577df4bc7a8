-- The columns of each raw dataset.
SELECT * FROM (VALUES
    ('fund_master', ['amfi_code', 'scheme_name', 'fund_house', 'category', 'subcategory', 'risk_grade']),
    ('investor_transactions', ['amfi_code', 'investor_id', 'transaction_date', 'transaction_type', 'amount', 'units',
        'price', 'state', 'kyc_status']),
    ('nav_history', ['amfi_code', 'value_date', 'nav', 'source_label']),
    ('scheme_performance', ['amfi_code', 'as_of_date', 'return_1m', 'return_3m', 'return_6m', 'return_1y', 'return_3y',
        'return_5y', 'expense_ratio', 'aum'])
) AS listed(dataset, column_names)
