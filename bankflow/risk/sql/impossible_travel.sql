WITH latest AS (
    SELECT * FROM raw_transactions
    QUALIFY transaction_id IS NULL OR row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY loaded_at DESC NULLS LAST, customer_id DESC NULLS LAST, transaction_date DESC NULLS LAST,
                 channel DESC NULLS LAST, location_country DESC NULLS LAST
    ) = 1
), visits AS (
    SELECT transaction_id, customer_id, transaction_date, lower(trim(location_country, ' ')) AS country
    FROM latest
    WHERE lower(trim(channel, ' ')) IN ('atm', 'in-branch')
      AND customer_id IS NOT NULL AND transaction_date IS NOT NULL AND country <> ''
), instants AS (
    SELECT customer_id, transaction_date, [max(country), min(country)] AS here,
        lag([max(country), min(country)]) OVER timeline AS before, lag(transaction_date) OVER timeline AS seen_at
    FROM visits
    GROUP BY customer_id, transaction_date
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY transaction_date)
)
SELECT visits.*,
    [other FOR other IN list_concat(here, before) IF other <> country][1] AS previous_country,
    CASE WHEN here[1] <> here[2] THEN 0 ELSE (epoch_us(transaction_date) - epoch_us(seen_at)) / 1e6 END AS seconds_apart
FROM visits JOIN instants USING (customer_id, transaction_date)
WHERE previous_country IS NOT NULL AND seconds_apart <= 7200
