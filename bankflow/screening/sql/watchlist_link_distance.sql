WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM raw_customers
    UNION
    SELECT customer_id, 'phone', regexp_replace(phone_number, '[^0-9]', '', 'g') FROM raw_customers
), links AS (
    SELECT DISTINCT one.customer_id AS a, other.customer_id AS b
    FROM contacts one
    JOIN contacts other USING (kind, contact)
    WHERE contact <> '' AND one.customer_id <> other.customer_id
), listed AS (
    SELECT DISTINCT customer_id
    FROM raw_customers
    JOIN raw_watchlists ON nullif(lower(regexp_replace(first_name || last_name, '[^A-Za-z0-9]', '', 'g')), '')
                         = nullif(lower(regexp_replace(entity_name, '[^A-Za-z0-9]', '', 'g')), '')
    WHERE customer_id IS NOT NULL
), reach(customer_id, hops, nearest_listed_id) USING KEY (customer_id) AS (
    SELECT customer_id, 0, customer_id FROM listed
    UNION ALL
    SELECT b, min(hops) + 1, min(nearest_listed_id)
    FROM reach
    JOIN links ON a = customer_id
    WHERE b NOT IN (SELECT customer_id FROM recurring.reach)
    GROUP BY b
)
SELECT * FROM reach
