SELECT array_to_string([
    CASE WHEN regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"' ELSE coalesce(field, '') END
    FOR field IN [
        customer_id, first_name, last_name, strftime(date_of_birth, '%Y-%m-%d'), gender, email, phone_number, address,
        city, country, occupation, income_bracket, strftime(customer_since, '%Y-%m-%d')
    ]
], ',') AS line
FROM raw_customers
