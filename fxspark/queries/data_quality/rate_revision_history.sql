-- uses: valid_records
WITH seen AS (
    SELECT base_currency, target_currency, trade_date, ingested_at, max(exchange_rate) AS rate
    FROM valid_records
    GROUP BY ALL
), marked AS (
    SELECT *, rate IS DISTINCT FROM lag(rate) OVER in_time AS starts
    FROM seen
    WINDOW in_time AS (PARTITION BY base_currency, target_currency, trade_date ORDER BY ingested_at)
), numbered AS (
    SELECT *, (sum(starts::INT) OVER in_time)::INT AS version_number
    FROM marked
    WINDOW in_time AS (PARTITION BY base_currency, target_currency, trade_date ORDER BY ingested_at)
)
SELECT base_currency, target_currency, trade_date, version_number,
       max(rate) AS exchange_rate, min(ingested_at) AS valid_from,
       lead(min(ingested_at)) OVER (PARTITION BY base_currency, target_currency, trade_date
                                    ORDER BY version_number) AS valid_to,
       count(*) AS sightings
FROM numbered
GROUP BY base_currency, target_currency, trade_date, version_number
