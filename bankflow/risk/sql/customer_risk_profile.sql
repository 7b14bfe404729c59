WITH customers AS (
    SELECT * FROM raw_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY loaded_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                 date_of_birth DESC NULLS LAST, gender DESC NULLS LAST, email DESC NULLS LAST,
                 phone_number DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST,
                 occupation DESC NULLS LAST, income_bracket DESC NULLS LAST, customer_since DESC NULLS LAST
    ) = 1
), accounts AS (
    SELECT * FROM raw_accounts
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id
        ORDER BY loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, account_type DESC NULLS LAST,
                 account_status DESC NULLS LAST, open_date DESC NULLS LAST, current_balance DESC NULLS LAST,
                 currency DESC NULLS LAST, credit_limit DESC NULLS LAST
    ) = 1
), credits AS (
    SELECT * FROM raw_credits
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY loaded_at DESC NULLS LAST, credit_score DESC NULLS LAST, number_of_credit_accounts DESC NULLS LAST,
                 total_credit_limit DESC NULLS LAST, total_credit_used DESC NULLS LAST,
                 number_of_late_payments DESC NULLS LAST, bankruptcies DESC NULLS LAST
    ) = 1
)
SELECT customer_id, country, income_bracket,
    (SELECT credit_score FROM credits WHERE customer_id = c.customer_id) AS credit_score,
    (SELECT count(*) FROM raw_transactions WHERE customer_id = c.customer_id) AS transaction_count,
    (SELECT count(*) FROM raw_transactions WHERE customer_id = c.customer_id AND amount > 1000) AS high_count,
    (SELECT count(*) FROM raw_transactions WHERE customer_id = c.customer_id AND is_flagged) AS flagged_count,
    (SELECT max(transaction_date) FROM raw_transactions WHERE customer_id = c.customer_id) AS last_transaction_at,
    (SELECT count(*) FROM accounts WHERE customer_id = c.customer_id AND account_status = 'active') AS active_accounts
FROM customers c
