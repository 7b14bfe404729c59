WITH tiers AS (
    SELECT channel,
        CASE WHEN amount > 1000 THEN 'HIGH' WHEN amount BETWEEN 500 AND 1000 THEN 'MEDIUM' ELSE 'LOW' END
            AS risk_level,
        count(*) AS labelled_count,
        count(*) FILTER (is_flagged) AS flagged_count
    FROM raw_transactions
    WHERE is_flagged IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    flagged_count / labelled_count AS flag_rate,
    flagged_count / nullif(sum(flagged_count) OVER (PARTITION BY channel), 0) AS share_of_flags
FROM tiers
