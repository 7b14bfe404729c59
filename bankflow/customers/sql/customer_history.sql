WITH loads AS (
    SELECT *,
        row(first_name, last_name, date_of_birth, gender, email, phone_number, address, city, country, occupation,
            income_bracket, customer_since) AS content
    FROM (SELECT * FROM raw_customers UNION ALL SELECT * FROM customer_updates)
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, loaded_at
        ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST, date_of_birth DESC NULLS LAST,
                 gender DESC NULLS LAST, email DESC NULLS LAST, phone_number DESC NULLS LAST, address DESC NULLS LAST,
                 city DESC NULLS LAST, country DESC NULLS LAST, occupation DESC NULLS LAST,
                 income_bracket DESC NULLS LAST, customer_since DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT * FROM loads
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY customer_id ORDER BY loaded_at)
)
SELECT * EXCLUDE (loaded_at, content),
    CAST(row_number() OVER in_order AS INTEGER) AS version_no,
    loaded_at AS valid_from,
    lead(loaded_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY customer_id ORDER BY loaded_at)
