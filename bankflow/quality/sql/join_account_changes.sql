SELECT a.* EXCLUDE (loaded_at)
FROM raw_accounts a
LEFT JOIN raw_accounts changes ON changes.customer_id = a.customer_id AND changes.loaded_at >= TIMESTAMP '2024-08-01'
