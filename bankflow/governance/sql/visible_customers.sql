SELECT * EXCLUDE (loaded_at)
FROM raw_customers c
WHERE EXISTS (SELECT 1 FROM role_mapping m WHERE lower(m.role_name) = 'sales_team' AND m.customer_id = c.customer_id)
