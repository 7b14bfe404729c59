WITH customers AS (
    SELECT customer_id, nullif(lower(regexp_replace(first_name || last_name, '[^A-Za-z0-9]', '', 'g')), '') AS name
    FROM raw_customers
    WHERE customer_id IS NOT NULL
), listings AS (
    SELECT entity_id, nullif(lower(regexp_replace(entity_name, '[^A-Za-z0-9]', '', 'g')), '') AS name
    FROM raw_watchlists
    WHERE entity_id IS NOT NULL
)
SELECT customer_id, entity_id, CAST(min(levenshtein(c.name, l.name)) AS INTEGER) AS distance
FROM customers c
JOIN listings l ON length(l.name) BETWEEN length(c.name) - 1 AND length(c.name) + 1
GROUP BY customer_id, entity_id
HAVING distance <= 1
