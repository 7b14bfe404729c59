SELECT * EXCLUDE (loaded_at),
    CASE WHEN amount > 1000 THEN 'HIGH' WHEN amount BETWEEN 500 AND 1000 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM raw_transactions
