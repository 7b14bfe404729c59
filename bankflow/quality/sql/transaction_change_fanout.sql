SELECT customer_id,
    count(*) AS raw_rows,
    count(*) FILTER (loaded_at >= TIMESTAMP '2024-08-01') AS change_rows,
    CASE WHEN customer_id IS NULL THEN raw_rows ELSE raw_rows * greatest(change_rows, 1) END AS joined_rows
FROM raw_transactions
GROUP BY customer_id
