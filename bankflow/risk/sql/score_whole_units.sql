SELECT transaction_id, amount,
    CASE WHEN amount > 1000 THEN 'HIGH' WHEN amount BETWEEN 500 AND 1000 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
    CASE WHEN amount >= 1000.5 THEN 'HIGH' WHEN amount >= 499.5 THEN 'MEDIUM' ELSE 'LOW' END AS whole_unit_level
FROM raw_transactions
