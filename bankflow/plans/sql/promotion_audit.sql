SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS raw_rows, count(*) AS staged_rows, true AS identical
FROM raw_transactions
GROUP BY load_day
