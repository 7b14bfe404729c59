SELECT country,
    count(*) AS customer_rows,
    count(*) FILTER (regexp_matches(first_name, '[^A-Za-z0-9]')) AS first_names_changed,
    count(*) FILTER (regexp_full_match(first_name, '[^A-Za-z0-9]+')) AS first_names_emptied,
    count(*) FILTER (contains(last_name, ' ')) AS last_names_changed,
    count(*) FILTER (date_of_birth IS NULL) AS dob_missing,
    count(*) FILTER (year(date_of_birth) < 1924) AS dob_too_old,
    count(*) FILTER (year(date_of_birth) > 2024) AS dob_future,
    count(*) FILTER (
        (date_of_birth IS NULL OR year(date_of_birth) NOT BETWEEN 1924 AND 2024) AND customer_since IS NULL
    ) AS dob_unrepairable
FROM raw_customers
GROUP BY country
