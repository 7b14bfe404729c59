SELECT transaction_id, customer_id, transaction_date, amount, currency, transaction_type, merchant_name
FROM raw_transactions
