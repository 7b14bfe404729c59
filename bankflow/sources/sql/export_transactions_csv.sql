SELECT CASE WHEN CAST(COLUMNS(*) AS VARCHAR) NOT IN ('', 'null') THEN COLUMNS(*) END AS "\0"
FROM (SELECT * EXCLUDE (loaded_at) FROM raw_transactions)
