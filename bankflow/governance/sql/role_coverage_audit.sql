WITH grants AS (
    SELECT lower(role_name) AS role_name, customer_id,
        EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = m.customer_id) AS known,
        count(DISTINCT lower(role_name)) OVER (PARTITION BY customer_id) AS roles
    FROM role_mapping m
    WHERE role_name IS NOT NULL
)
SELECT role_name,
    count(*) AS mapping_rows,
    count(DISTINCT customer_id) FILTER (known) AS visible_customers,
    count(DISTINCT customer_id) FILTER (NOT known) AS dangling_ids,
    count(DISTINCT customer_id) FILTER (known AND roles = 1) AS sole_customers
FROM grants
GROUP BY role_name
