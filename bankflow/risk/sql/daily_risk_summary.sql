SELECT CAST(transaction_date AS DATE) AS transaction_day, currency,
    CASE WHEN amount > 1000 THEN 'HIGH' WHEN amount BETWEEN 500 AND 1000 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
    count(*) AS transaction_count,
    count(*) FILTER (is_flagged) AS flagged_count,
    count(DISTINCT customer_id) AS customer_count,
    sum(amount) AS total_amount
FROM raw_transactions
GROUP BY ALL
