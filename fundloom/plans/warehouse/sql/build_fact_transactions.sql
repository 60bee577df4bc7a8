-- The valid transactions, numbered by code, date and arrival.
SELECT row_number() OVER (ORDER BY amfi_code NULLS LAST, transaction_date, line_no) AS transaction_id, amfi_code,
    strftime(transaction_date, '%Y%m%d')::INT AS date_id, transaction_type, amount, units, price, state, kyc_status,
    investor_id
FROM clean_transactions
