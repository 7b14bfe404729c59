SELECT transaction_id, customer_id, amount,
    CASE WHEN amount > 1000 THEN 'HIGH' WHEN amount BETWEEN 500 AND 1000 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
    regexp_replace(first_name, '[^A-Za-z0-9]', '', 'g') AS first_name,
    replace(last_name, ' ', '') AS last_name,
    CASE WHEN year(date_of_birth) BETWEEN 1924 AND 2024 THEN date_of_birth
         ELSE CAST(customer_since - INTERVAL 18 YEAR AS DATE) END AS date_of_birth
FROM raw_transactions
JOIN raw_customers USING (customer_id)
WHERE is_flagged
