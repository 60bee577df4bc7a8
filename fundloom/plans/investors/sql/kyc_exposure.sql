-- Every transaction under its investor's latest state and status.
SELECT last_state AS state, last_status AS kyc_status, count(DISTINCT investor_id) AS n_investors,
    count(DISTINCT investor_id) FILTER (own_status <> last_status) AS n_changed,
    sum(if(transaction_type IN ('SIP', 'LUMPSUM'), amount, 0)) AS purchase_amount,
    sum(if(transaction_type = 'REDEMPTION', amount, 0)) AS redemption_amount
FROM (
    SELECT investor_id, transaction_type, amount, kyc_status AS own_status,
        first_value(state) OVER newest AS last_state, first_value(kyc_status) OVER newest AS last_status
    FROM clean_transactions WHERE investor_id IS NOT NULL
    WINDOW newest AS (PARTITION BY investor_id ORDER BY transaction_date DESC, line_no DESC)
)
GROUP BY last_state, last_status
