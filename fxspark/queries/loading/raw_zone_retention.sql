-- uses: file_records as raw_rates, valid_records
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY base_currency, target_currency, trade_date
        ORDER BY ingested_at DESC, exchange_rate DESC, file_path) AS place
    FROM valid_records
), counts AS (
    SELECT file_path, count(DISTINCT (base_currency, target_currency, trade_date)) AS held,
           count(*) FILTER (place = 1) AS supplied
    FROM ranked
    GROUP BY ALL
)
SELECT file_path, coalesce(held, 0) AS quotes, coalesce(supplied, 0) AS supplied_quotes,
       CASE WHEN is_corrupt THEN 'QUARANTINE'
            WHEN supplied > 0 THEN 'KEEP'
            ELSE 'EXPIRE' END AS retention_action
FROM snapshots LEFT JOIN counts USING (file_path)
