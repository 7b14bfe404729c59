SELECT customer_id, first_name, last_name, date_of_birth, gender, email, phone_number, income_bracket, customer_since,
       account_id, account_type, currency, credit_limit
FROM raw_customers
JOIN raw_accounts USING (customer_id)
