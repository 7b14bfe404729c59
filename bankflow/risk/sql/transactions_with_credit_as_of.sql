WITH reports AS (
    SELECT * FROM raw_credits
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, loaded_at
        ORDER BY credit_score DESC NULLS LAST, number_of_credit_accounts DESC NULLS LAST,
                 total_credit_limit DESC NULLS LAST, total_credit_used DESC NULLS LAST,
                 number_of_late_payments DESC NULLS LAST, bankruptcies DESC NULLS LAST
    ) = 1
)
SELECT t.transaction_id, t.customer_id, t.transaction_date,
    CASE WHEN amount > 1000 THEN 'HIGH' WHEN amount BETWEEN 500 AND 1000 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
    r.credit_score, r.total_credit_used, r.loaded_at AS credit_loaded_at
FROM raw_transactions t
ASOF LEFT JOIN reports r ON t.customer_id = r.customer_id AND t.transaction_date >= r.loaded_at
