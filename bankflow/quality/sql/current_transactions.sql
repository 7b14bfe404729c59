SELECT *, count(*) OVER (PARTITION BY transaction_id) AS deliveries
FROM raw_transactions
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, transaction_date DESC NULLS LAST,
             amount DESC NULLS LAST, currency DESC NULLS LAST, transaction_type DESC NULLS LAST,
             channel DESC NULLS LAST, merchant_name DESC NULLS LAST, merchant_category DESC NULLS LAST,
             location_country DESC NULLS LAST, location_city DESC NULLS LAST, is_flagged DESC NULLS LAST
) = 1
