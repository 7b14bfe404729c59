SELECT * EXCLUDE (loaded_at) REPLACE (
    regexp_replace(first_name, '[^A-Za-z0-9]', '', 'g') AS first_name,
    replace(last_name, ' ', '') AS last_name,
    CASE WHEN year(date_of_birth) BETWEEN 1924 AND 2024 THEN date_of_birth
         ELSE CAST(customer_since - INTERVAL 18 YEAR AS DATE) END AS date_of_birth
)
FROM raw_customers
