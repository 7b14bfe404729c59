WITH accounts AS (
    SELECT * FROM raw_accounts
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id
        ORDER BY loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, account_type DESC NULLS LAST,
                 account_status DESC NULLS LAST, open_date DESC NULLS LAST, current_balance DESC NULLS LAST,
                 currency DESC NULLS LAST, credit_limit DESC NULLS LAST
    ) = 1
)
SELECT currency, account_type, account_status, count(*) AS account_count, sum(current_balance) AS total_balance
FROM accounts
GROUP BY ALL
