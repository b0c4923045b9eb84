-- uses: quotes
SELECT base_currency, count(*) AS total_records,
       count(DISTINCT target_currency) AS unique_currencies,
       min(trade_date) AS earliest_date, max(trade_date) AS latest_date,
       avg(exchange_rate) AS avg_exchange_rate
FROM quotes
GROUP BY ALL
