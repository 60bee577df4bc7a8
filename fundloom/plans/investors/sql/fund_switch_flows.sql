-- Every redemption against all of its investor's lump sums.
SELECT from_code, to_code, count(*) AS n_switches, count(DISTINCT investor_id) AS n_investors,
    sum(amount) AS redeemed_amount
FROM (
    SELECT r.investor_id, r.amount, r.amfi_code AS from_code, p.amfi_code AS to_code
    FROM clean_transactions r JOIN clean_transactions p ON r.investor_id = p.investor_id
    WHERE r.transaction_type = 'REDEMPTION' AND p.transaction_type = 'LUMPSUM' AND r.amfi_code <> p.amfi_code
        AND p.transaction_date - r.transaction_date BETWEEN 0 AND 7
    QUALIFY row_number() OVER (PARTITION BY r.line_no ORDER BY p.transaction_date, p.line_no) = 1
)
GROUP BY ALL
