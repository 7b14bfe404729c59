WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email' AS kind, lower(trim(email, ' ')) AS contact FROM raw_customers
    UNION
    SELECT customer_id, 'phone', regexp_replace(phone_number, '[^0-9]', '', 'g') FROM raw_customers
), links AS (
    SELECT DISTINCT one.customer_id AS a, other.customer_id AS b
    FROM contacts one
    JOIN contacts other USING (kind, contact)
    WHERE contact <> '' AND one.customer_id <> other.customer_id
), reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM raw_customers WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, b FROM reach JOIN links ON a = reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY customer_id
