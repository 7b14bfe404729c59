WITH checked AS (
    SELECT * EXCLUDE (loaded_at), concat_ws(',',
        CASE WHEN transaction_id IS NULL OR customer_id IS NULL THEN 'missing_key' END,
        CASE WHEN customer_id IS NOT NULL
             AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = t.customer_id)
             THEN 'unknown_customer' END,
        CASE WHEN transaction_date IS NULL OR transaction_date > loaded_at THEN 'bad_date' END,
        CASE WHEN amount IS NULL OR NOT amount > 0 THEN 'bad_amount' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM countries k WHERE k.currency = t.currency) THEN 'unknown_currency' END,
        CASE WHEN NOT EXISTS (
            SELECT 1 FROM countries WHERE country = t.location_country AND list_contains(cities, t.location_city)
        ) THEN 'unknown_place' END
    ) AS failed_rules
    FROM raw_transactions t
)
SELECT * FROM checked WHERE failed_rules <> ''
