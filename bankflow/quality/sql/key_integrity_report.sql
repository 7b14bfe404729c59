WITH versions AS (
    SELECT 'transactions' AS entity, transaction_id AS key, customer_id, copies
    FROM (SELECT * EXCLUDE (loaded_at), count(*) AS copies FROM raw_transactions GROUP BY ALL)
    UNION ALL
    SELECT 'customers' AS entity, customer_id AS key, customer_id, copies
    FROM (SELECT * EXCLUDE (loaded_at), count(*) AS copies FROM raw_customers GROUP BY ALL)
    UNION ALL
    SELECT 'accounts' AS entity, account_id AS key, customer_id, copies
    FROM (SELECT * EXCLUDE (loaded_at), count(*) AS copies FROM raw_accounts GROUP BY ALL)
    UNION ALL
    SELECT 'credits' AS entity, customer_id AS key, customer_id, copies
    FROM (SELECT * EXCLUDE (loaded_at), count(*) AS copies FROM raw_credits GROUP BY ALL)
    UNION ALL
    SELECT 'watchlists' AS entity, entity_id AS key, NULL AS customer_id, copies
    FROM (SELECT * EXCLUDE (loaded_at), count(*) AS copies FROM raw_watchlists GROUP BY ALL)
), keys AS (
    SELECT entity, key, count(*) AS versions, sum(copies) AS copies,
        sum(copies) FILTER (
            customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = v.customer_id)
        ) AS orphans
    FROM versions v
    GROUP BY entity, key
)
SELECT entity,
    CAST(sum(copies) AS BIGINT) AS row_count,
    CAST(coalesce(sum(copies) FILTER (key IS NULL), 0) AS BIGINT) AS null_key_rows,
    count(key) FILTER (copies > 1) AS repeated_keys,
    count(key) FILTER (versions > 1) AS conflicting_keys,
    CAST(coalesce(sum(orphans), 0) AS BIGINT) AS orphan_rows
FROM keys
GROUP BY entity
