-- uses: valid_records
SELECT base_currency, target_currency, trade_date, count(DISTINCT exchange_rate) AS distinct_rates,
       first(exchange_rate ORDER BY ingested_at, exchange_rate DESC) AS first_rate,
       first(exchange_rate ORDER BY ingested_at DESC, exchange_rate DESC) AS latest_rate,
       (max(exchange_rate) - min(exchange_rate)) / min(exchange_rate) * 100 AS spread_percent
FROM valid_records
GROUP BY ALL
HAVING distinct_rates > 1
