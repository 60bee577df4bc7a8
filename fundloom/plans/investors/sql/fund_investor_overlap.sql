-- All pairs of funds with a common buyer, ranked.
WITH buyers AS (
    SELECT amfi_code, investor_id, count(*) OVER (PARTITION BY amfi_code) AS n_buyers
    FROM clean_transactions
    WHERE transaction_type IN ('SIP', 'LUMPSUM') AND investor_id IS NOT NULL AND amfi_code IS NOT NULL
    GROUP BY amfi_code, investor_id
)
SELECT a.amfi_code, (row_number()
    OVER (PARTITION BY a.amfi_code ORDER BY count(*) DESC, b.amfi_code))::INT AS overlap_rank,
    b.amfi_code AS other_code, count(*) AS shared_investors, count(*) / (a.n_buyers + b.n_buyers - count(*)) AS jaccard
FROM buyers a JOIN buyers b ON a.investor_id = b.investor_id AND a.amfi_code <> b.amfi_code
GROUP BY a.amfi_code, b.amfi_code, a.n_buyers, b.n_buyers
QUALIFY overlap_rank <= 5
