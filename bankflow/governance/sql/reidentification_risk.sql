WITH customers AS (
    SELECT * FROM raw_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY loaded_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                 date_of_birth DESC NULLS LAST, gender DESC NULLS LAST, email DESC NULLS LAST,
                 phone_number DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST
    ) = 1
)
SELECT country,
    count(*) AS customer_count,
    count(*) FILTER (crowd = 1) AS singled_out,
    count(*) FILTER (crowd < 5) AS in_small_crowds,
    min(crowd) AS smallest_crowd
FROM (SELECT country, count(*) OVER (PARTITION BY country, city, gender, date_of_birth) AS crowd FROM customers)
GROUP BY country
