SELECT * EXCLUDE (loaded_at)
FROM raw_credits
WHERE credit_score BETWEEN 300 AND 579 AND total_credit_used > 5000
