WITH payments AS (
    SELECT *, row_number() OVER () AS row_no,
        nullif(lower(regexp_replace(merchant_name, '[^A-Za-z0-9]', '', 'g')), '') AS name
    FROM raw_transactions
), listings AS (
    SELECT *, nullif(lower(regexp_replace(entity_name, '[^A-Za-z0-9]', '', 'g')), '') AS name FROM raw_watchlists
)
SELECT transaction_id, customer_id, transaction_date, amount, merchant_name,
    min(listed_date) AS first_listed,
    CASE WHEN bool_or(risk_category = 'High') THEN 'High'
         WHEN bool_or(risk_category = 'Medium') THEN 'Medium'
         WHEN bool_or(risk_category = 'Low') THEN 'Low' END AS worst_category
FROM payments
JOIN listings USING (name)
WHERE listed_date <= CAST(transaction_date AS DATE)
GROUP BY row_no, transaction_id, customer_id, transaction_date, amount, merchant_name
