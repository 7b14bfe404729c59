WITH latest AS (
    SELECT * FROM raw_transactions
    QUALIFY transaction_id IS NULL OR row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, transaction_date DESC NULLS LAST,
                 amount DESC NULLS LAST, currency DESC NULLS LAST, transaction_type DESC NULLS LAST
    ) = 1
)
SELECT customer_id, CAST(transaction_date AS DATE) AS transaction_day, currency, transaction_type,
    count(*) AS parts,
    CAST(sum(CAST(amount AS DECIMAL(10, 6))) AS DOUBLE) AS total_amount,
    max(amount) AS largest_part
FROM latest
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount > 0 AND amount <= 1000
GROUP BY ALL
HAVING total_amount > 1000
