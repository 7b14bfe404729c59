SELECT customer_id, first_name, last_name,
    CASE WHEN year(date_of_birth) BETWEEN 1924 AND 2024 THEN date_of_birth
         ELSE CAST(customer_since - INTERVAL 18 YEAR AS DATE) END AS cleansed_dob
FROM raw_customers
