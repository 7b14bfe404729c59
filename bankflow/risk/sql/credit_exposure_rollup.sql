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
SELECT country, income_bracket,
    grouping(income_bracket) = 1 AS is_subtotal,
    count(*) AS customer_count,
    sum(total_credit_limit) AS total_limit,
    sum(total_credit_used) AS total_used,
    avg(credit_score) FILTER (credit_score BETWEEN 300 AND 850) AS mean_score
FROM customers
JOIN credits USING (customer_id)
GROUP BY GROUPING SETS ((country, income_bracket), (country))
