WITH customers AS (
    SELECT * FROM (SELECT * FROM raw_customers UNION ALL SELECT * FROM customer_updates)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY loaded_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                 date_of_birth DESC NULLS LAST, gender DESC NULLS LAST, email DESC NULLS LAST,
                 phone_number DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST,
                 occupation DESC NULLS LAST, income_bracket DESC NULLS LAST, customer_since DESC NULLS LAST
    ) = 1
)
SELECT * REPLACE (
    regexp_replace(first_name, '[^A-Za-z0-9]', '', 'g') AS first_name,
    replace(last_name, ' ', '') AS last_name,
    CASE WHEN year(date_of_birth) BETWEEN 1924 AND 2024 THEN date_of_birth
         ELSE CAST(customer_since - INTERVAL 18 YEAR AS DATE) END AS date_of_birth
)
FROM customers
