WITH roles(role_name) AS (VALUES ('sales_team'), ('customer_service')), seen AS (
    SELECT role_name, currency, CASE WHEN role_name <> 'customer_service' THEN amount END AS amount
    FROM roles, raw_transactions t
    WHERE EXISTS (
        SELECT 1
        FROM role_mapping m
        JOIN raw_customers USING (customer_id)
        WHERE lower(m.role_name) = roles.role_name AND m.customer_id = t.customer_id
    )
)
SELECT role_name, currency,
    CASE WHEN amount > 1000 THEN 'HIGH' WHEN amount BETWEEN 500 AND 1000 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
    count(*) AS transaction_count,
    sum(amount) AS total_amount
FROM seen
GROUP BY ALL
