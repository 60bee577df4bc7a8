-- Each raw label beside what standardizing made of it.
SELECT field, raw_value, standard_value, count(*) AS n_rows
FROM (
    SELECT unnest(['transaction_type', 'kyc_status']) AS field,
        unnest([as_written(r.transaction_type), as_written(r.kyc_status)]) AS raw_value,
        unnest([t.transaction_type, t.kyc_status]) AS standard_value
    FROM investor_transactions r JOIN transaction_rows t USING (line_no)
)
GROUP BY ALL
