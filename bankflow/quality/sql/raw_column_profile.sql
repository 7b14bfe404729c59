WITH cells AS (
    SELECT 'transactions' AS entity, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), CAST(COLUMNS(*) AS VARCHAR)] FROM raw_transactions) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'customers' AS entity, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), CAST(COLUMNS(*) AS VARCHAR)] FROM raw_customers) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'accounts' AS entity, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), CAST(COLUMNS(*) AS VARCHAR)] FROM raw_accounts) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'credits' AS entity, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), CAST(COLUMNS(*) AS VARCHAR)] FROM raw_credits) ON COLUMNS(*)
    )
    UNION ALL
    SELECT 'watchlists' AS entity, * FROM (
        UNPIVOT (SELECT [typeof(COLUMNS(*)), CAST(COLUMNS(*) AS VARCHAR)] FROM raw_watchlists) ON COLUMNS(*)
    )
)
SELECT entity, name AS column_name,
    count(*) AS row_count,
    count(*) - count(value[2]) AS null_count,
    count(DISTINCT CASE WHEN value = ['DOUBLE', '-0.0'] THEN '0.0' ELSE value[2] END) AS distinct_count,
    CAST(max(length(value[2])) FILTER (value[1] = 'VARCHAR') AS INTEGER) AS max_length
FROM cells
WHERE name <> 'loaded_at'
GROUP BY entity, name
