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
)
SELECT transaction_id, customer_id, transaction_date, amount, is_flagged,
    CASE WHEN amount > 1000 THEN 'HIGH' WHEN amount BETWEEN 500 AND 1000 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
    country, income_bracket
FROM raw_transactions
LEFT JOIN customers USING (customer_id)
WHERE amount > 1000 OR is_flagged
