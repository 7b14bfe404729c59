WITH roles(role_name) AS (VALUES ('risk_management'), ('RISK_MANAGEMENT'), ('sales_team'))
SELECT * EXCLUDE (loaded_at) REPLACE (
    CASE WHEN lower(role_name) NOT IN ('risk_management') THEN credit_score END AS credit_score,
    CASE WHEN lower(role_name) NOT IN ('risk_management') THEN total_credit_limit END AS total_credit_limit
)
FROM roles, raw_credits
