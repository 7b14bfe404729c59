SELECT * EXCLUDE (loaded_at)
FROM raw_customers c
WHERE EXISTS (SELECT 1 FROM raw_transactions t WHERE t.customer_id = c.customer_id AND t.is_flagged)
