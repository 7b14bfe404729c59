WITH roles(role_name) AS (VALUES ('Customer_Service'), ('risk_management'))
SELECT * EXCLUDE (loaded_at) REPLACE (
    CASE WHEN lower(role_name) NOT IN ('customer_service', 'marketing') THEN amount END AS amount
)
FROM roles, raw_transactions
