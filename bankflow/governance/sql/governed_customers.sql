WITH roles(role_name) AS (VALUES ('sales_team'), ('marketing_team'), ('marketing'))
SELECT * EXCLUDE (loaded_at) REPLACE (
    CASE WHEN lower(role_name) = 'sales_team' THEN 'MASKED' ELSE first_name END AS first_name,
    CASE WHEN lower(role_name) = 'sales_team' THEN 'MASKED' ELSE last_name END AS last_name,
    CASE WHEN lower(role_name) = 'sales_team' THEN 'MASKED' ELSE email END AS email,
    CASE WHEN lower(role_name) = 'sales_team' THEN 'MASKED' ELSE phone_number END AS phone_number
)
FROM roles, raw_customers c
WHERE EXISTS (
    SELECT 1 FROM role_mapping m WHERE lower(m.role_name) = roles.role_name AND m.customer_id = c.customer_id
)
