WITH latest AS (
    SELECT * FROM customer_updates
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY loaded_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                 date_of_birth DESC NULLS LAST, gender DESC NULLS LAST, email DESC NULLS LAST,
                 phone_number DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST,
                 occupation DESC NULLS LAST, income_bracket DESC NULLS LAST, customer_since DESC NULLS LAST
    ) = 1
)
SELECT latest.* EXCLUDE (loaded_at), 'updated' AS action FROM raw_customers JOIN latest USING (customer_id)
UNION ALL
SELECT * EXCLUDE (loaded_at), 'kept' FROM raw_customers ANTI JOIN latest USING (customer_id)
UNION ALL
SELECT * EXCLUDE (loaded_at), 'inserted' FROM latest ANTI JOIN raw_customers USING (customer_id)
UNION ALL
SELECT * EXCLUDE (loaded_at), 'inserted' FROM customer_updates WHERE customer_id IS NULL
