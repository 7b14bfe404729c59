WITH merchants AS (
    SELECT location_country,
        regexp_replace(trim(lower(merchant_name), ' '), ' +', ' ', 'g') AS merchant,
        count(*) FILTER (amount > 1000) AS high_count,
        count(*) AS transaction_count
    FROM raw_transactions
    WHERE location_country IS NOT NULL AND merchant_name IS NOT NULL
    GROUP BY ALL
)
SELECT location_country,
    CAST(row_number() OVER (PARTITION BY location_country ORDER BY high_count DESC, merchant) AS INTEGER) AS rank_no,
    merchant, high_count, transaction_count
FROM merchants
WHERE high_count > 0
QUALIFY rank_no <= 10
