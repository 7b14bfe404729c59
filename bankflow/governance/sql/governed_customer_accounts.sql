WITH roles(role_name) AS (VALUES ('sales_team'), ('customer_service'))
SELECT role_name, c.customer_id,
    CASE WHEN lower(role_name) = 'sales_team' THEN 'MASKED' ELSE first_name END AS first_name,
    CASE WHEN lower(role_name) = 'sales_team' THEN 'MASKED' ELSE last_name END AS last_name,
    CASE WHEN lower(role_name) = 'sales_team' THEN 'MASKED' ELSE email END AS email,
    CASE WHEN lower(role_name) = 'sales_team' THEN 'MASKED' ELSE phone_number END AS phone_number,
    account_id, account_type,
    CASE WHEN role_name <> 'customer_service' THEN current_balance END AS current_balance,
    credit_limit
FROM roles, raw_customers c
JOIN raw_accounts a ON a.customer_id = c.customer_id
WHERE EXISTS (
    SELECT 1 FROM role_mapping m WHERE lower(m.role_name) = roles.role_name AND m.customer_id = c.customer_id
)
