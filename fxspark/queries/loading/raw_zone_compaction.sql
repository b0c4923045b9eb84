-- uses: valid_records
SELECT base_currency, target_currency, trade_date, exchange_rate,
       count(*) AS copies, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen
FROM valid_records
GROUP BY ALL
