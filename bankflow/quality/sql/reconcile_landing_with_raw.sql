WITH lines AS (
    SELECT file_name, line_no, regexp_replace(line, '\r$', '') || ',' AS line
    FROM landing_lines
    WHERE entity = 'transactions'
), split AS (
    SELECT file_name, line_no, [
        nullif(nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, ''), 'null')
        FOR field IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
    ] AS f
    FROM lines
    WHERE regexp_full_match(line, '(?:(?:"(?:[^"]|"")*"|[^",][^,]*|),){12}')
), landed AS (
    SELECT file_name, line_no, f[1] AS transaction_id,
        row(f[2], TRY_CAST(f[3] AS TIMESTAMP), TRY_CAST(f[4] AS DOUBLE), f[5], f[6], f[7], f[8], f[9], f[10], f[11],
            TRY_CAST(f[12] AS BOOLEAN)) AS content
    FROM split
    WHERE (f[3] IS NULL OR f[3] >= '0001' AND TRY_CAST(f[3] AS TIMESTAMP) IS NOT NULL
           AND regexp_full_match(f[3], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'))
      AND (f[4] IS NULL OR regexp_full_match(f[4], '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?'))
      AND (f[12] IS NULL OR lower(f[12]) IN ('true', 'false'))
)
SELECT file_name, line_no, transaction_id,
    CASE WHEN transaction_id IS NULL THEN 'no_key'
         WHEN count(loaded_at) = 0 THEN 'new'
         WHEN bool_or(content IS NOT DISTINCT FROM row(
             customer_id, transaction_date, amount, currency, transaction_type, channel, merchant_name,
             merchant_category, location_country, location_city, is_flagged)) THEN 'resent'
         ELSE 'changed' END AS status
FROM landed
LEFT JOIN raw_transactions USING (transaction_id)
GROUP BY file_name, line_no, transaction_id
