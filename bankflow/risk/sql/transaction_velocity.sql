SELECT transaction_id, customer_id, transaction_date,
    count(*) OVER last_day AS count_24h,
    count(*) FILTER (amount > 1000) OVER last_day AS high_24h,
    (micros - max(micros) OVER earlier) / 1e6 AS seconds_since_previous
FROM (SELECT *, epoch_us(transaction_date) AS micros FROM raw_transactions)
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
WINDOW last_day AS (PARTITION BY customer_id ORDER BY micros RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW),
       earlier AS (PARTITION BY customer_id ORDER BY micros RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
