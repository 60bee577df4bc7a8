-- Every raw transaction row, typed and standardized; a missing type stays null.
SELECT line_no, as_date(transaction_date) AS transaction_date, as_number(amount) AS amount,
    standard_type(transaction_type) AS transaction_type, standard_kyc(kyc_status) AS kyc_status,
    as_written(state) AS state, as_code(amfi_code) AS amfi_code, as_written(investor_id) AS investor_id,
    as_number(units) AS units, as_number(price) AS price
FROM investor_transactions
