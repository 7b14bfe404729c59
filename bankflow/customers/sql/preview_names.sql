SELECT customer_id,
    regexp_replace(first_name, '[^A-Za-z0-9]', '', 'g') AS first_name_cleaned,
    regexp_replace(last_name, '[^A-Za-z0-9]', '', 'g') AS last_name_cleaned
FROM raw_customers
