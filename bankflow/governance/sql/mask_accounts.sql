WITH roles(role_name) AS (VALUES ('customer_service'), ('MARKETING'), ('marketing_team'))
SELECT * EXCLUDE (loaded_at) REPLACE (
    CASE WHEN lower(role_name) NOT IN ('customer_service', 'marketing') THEN current_balance END AS current_balance
)
FROM roles, raw_accounts
