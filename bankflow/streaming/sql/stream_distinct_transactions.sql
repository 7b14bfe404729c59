SELECT DISTINCT * EXCLUDE (loaded_at) FROM raw_transactions
