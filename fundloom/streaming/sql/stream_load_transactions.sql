-- The transaction facts once all rows have arrived.
SELECT line_no, amfi_code, strftime(transaction_date, '%Y%m%d')::INT AS date_id, transaction_type, amount, units, price,
    state, kyc_status, investor_id
FROM clean_transactions
