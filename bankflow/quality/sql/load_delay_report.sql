SELECT CAST(loaded_at AS DATE) AS load_day,
    count(*) AS row_count,
    count(*) FILTER (delay > 86400) AS late_rows,
    count(*) FILTER (delay < 0) AS early_rows,
    median(delay) AS median_delay_seconds,
    max(delay) AS max_delay_seconds
FROM (SELECT loaded_at, (epoch_us(loaded_at) - epoch_us(transaction_date)) / 1e6 AS delay FROM raw_transactions)
GROUP BY load_day
