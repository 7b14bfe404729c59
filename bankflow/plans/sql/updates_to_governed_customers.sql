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
), merged AS (
    SELECT latest.* FROM raw_customers JOIN latest USING (customer_id)
    UNION ALL SELECT * FROM raw_customers ANTI JOIN latest USING (customer_id)
    UNION ALL SELECT * FROM latest ANTI JOIN raw_customers USING (customer_id)
    UNION ALL SELECT * FROM customer_updates WHERE customer_id IS NULL
), roles(role_name) AS (VALUES (NULL), ('sales_team'), ('marketing_team'))
SELECT * EXCLUDE (loaded_at) REPLACE (
    if(role_name = 'sales_team', 'MASKED', regexp_replace(first_name, '[^A-Za-z0-9]', '', 'g')) AS first_name,
    if(role_name = 'sales_team', 'MASKED', replace(last_name, ' ', '')) AS last_name,
    if(role_name = 'sales_team', 'MASKED', email) AS email,
    if(role_name = 'sales_team', 'MASKED', phone_number) AS phone_number,
    CASE WHEN year(date_of_birth) BETWEEN 1924 AND 2024 THEN date_of_birth
         ELSE CAST(customer_since - INTERVAL 18 YEAR AS DATE) END AS date_of_birth
)
FROM roles, merged c
WHERE role_name IS NULL OR EXISTS (
    SELECT 1 FROM role_mapping m WHERE lower(m.role_name) = roles.role_name AND m.customer_id = c.customer_id
)
