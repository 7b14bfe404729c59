WITH differences AS (
    SELECT * EXCLUDE (is_raw), count(*) FILTER (is_raw) AS raw_copies, count(*) FILTER (NOT is_raw) AS staged_copies
    FROM (SELECT *, true AS is_raw FROM raw_transactions UNION ALL SELECT *, false FROM staged_transactions)
    GROUP BY ALL
    HAVING raw_copies <> staged_copies
)
SELECT *,
    CASE WHEN staged_copies < raw_copies THEN 'lost'
         WHEN raw_copies > 0 THEN 'doubled'
         WHEN EXISTS (
             SELECT 1 FROM differences lost
             WHERE lost.staged_copies < lost.raw_copies
               AND lost.transaction_id = found.transaction_id AND lost.loaded_at = found.loaded_at
         ) THEN 'changed'
         ELSE 'foreign' END AS finding
FROM differences found
