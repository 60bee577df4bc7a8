-- Each delivery's valid transactions.
SELECT delivery_id, record_no, as_date(date_text) AS transaction_date, as_number(amount_text) AS amount,
    standard_type(type_text) AS transaction_type, standard_kyc(kyc_text) AS kyc_status, as_written(state_text) AS state,
    as_code(code_text) AS amfi_code, as_written(investor_text) AS investor_id,
    as_number(units_text) AS units, as_number(price_text) AS price
FROM (
    SELECT *, record[places['transaction_date']] AS date_text, record[places['amount']] AS amount_text,
        record[places['transaction_type']] AS type_text, record[places['kyc_status']] AS kyc_text,
        record[places['state']] AS state_text, record[places['amfi_code']] AS code_text,
        record[places['investor_id']] AS investor_text, record[list_position(headers, 'units')] AS units_text,
        record[list_position(headers, 'price')] AS price_text
    FROM delivered_records WHERE file_name = 'investor_transactions.csv'
)
WHERE transaction_date IS NOT NULL AND amount > 0 AND transaction_type IS NOT NULL
