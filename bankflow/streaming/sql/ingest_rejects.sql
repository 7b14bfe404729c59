WITH layouts(entity, names) AS (VALUES
    ('transactions', ['transaction_id', 'customer_id', 'transaction_date', 'amount', 'currency', 'transaction_type',
        'channel', 'merchant_name', 'merchant_category', 'location_country', 'location_city', 'is_flagged']),
    ('customers', ['customer_id', 'first_name', 'last_name', 'date_of_birth', 'gender', 'email', 'phone_number',
        'address', 'city', 'country', 'occupation', 'income_bracket', 'customer_since']),
    ('accounts', ['account_id', 'customer_id', 'account_type', 'account_status', 'open_date', 'current_balance',
        'currency', 'credit_limit']),
    ('credits', ['customer_id', 'credit_score', 'number_of_credit_accounts', 'total_credit_limit', 'total_credit_used',
        'number_of_late_payments', 'bankruptcies']),
    ('watchlists', ['entity_id', 'entity_name', 'entity_type', 'risk_category', 'listed_date'])
), lines AS (
    SELECT file_name, line_no, entity, names, regexp_replace(line, '\r$', '') AS line
    FROM landing_lines
    JOIN layouts USING (entity)
), split AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS fields,
        len(fields) = len(names) AND array_to_string(fields, ',') = line AS well_shaped
    FROM lines
    WHERE line NOT IN ('', array_to_string(names, ','))
), cells AS (
    SELECT file_name, line_no, place, names[place] AS name, fields[place] AS field,
        CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END AS text
    FROM (SELECT *, generate_subscripts(names, 1) AS place FROM split WHERE well_shaped)
), bad_values AS (
    SELECT file_name, line_no, arg_min(name, place) AS bad_column
    FROM cells
    WHERE text NOT IN ('', 'null') AND NOT CASE
        WHEN name = 'transaction_date' THEN text >= '0001' AND TRY_CAST(text AS TIMESTAMP) IS NOT NULL
            AND regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        WHEN name IN ('date_of_birth', 'customer_since', 'open_date', 'listed_date')
            THEN text >= '0001' AND TRY_CAST(text AS DATE) IS NOT NULL AND regexp_full_match(text, '\d{4}-\d\d-\d\d')
        WHEN name IN ('amount', 'current_balance', 'credit_limit', 'total_credit_limit', 'total_credit_used')
            THEN regexp_full_match(text, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?')
        WHEN name IN ('credit_score', 'number_of_credit_accounts', 'number_of_late_payments', 'bankruptcies')
            THEN TRY_CAST(text AS BIGINT) IS NOT NULL AND regexp_full_match(text, '[+-]?\d+')
        WHEN name = 'is_flagged' THEN lower(text) IN ('true', 'false')
        ELSE true END
    GROUP BY file_name, line_no
)
SELECT file_name, line_no, entity, line, CASE WHEN well_shaped THEN 'value' ELSE 'shape' END AS reason, bad_column
FROM split
LEFT JOIN bad_values USING (file_name, line_no)
WHERE NOT well_shaped OR bad_column IS NOT NULL
