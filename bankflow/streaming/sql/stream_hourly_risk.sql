SELECT date_trunc('hour', transaction_date) AS hour_start,
    CASE WHEN amount > 1000 THEN 'HIGH' WHEN amount BETWEEN 500 AND 1000 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
    count(*) AS transaction_count,
    count(*) FILTER (is_flagged) AS flagged_count
FROM raw_transactions
WHERE transaction_date IS NOT NULL
GROUP BY ALL
