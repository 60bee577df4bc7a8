-- The purchases and redemptions that move an investor's units in a fund.
SELECT *, CASE transaction_type WHEN 'REDEMPTION' THEN -1 ELSE 1 END AS direction
FROM clean_transactions
WHERE transaction_type <> 'UNKNOWN' AND amfi_code IS NOT NULL AND investor_id IS NOT NULL AND units > 0
