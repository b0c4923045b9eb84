-- uses: enriched
SELECT base_currency, target_currency, trade_date, exchange_rate, moving_avg_7d, moving_avg_30d,
       100 * exchange_rate / first(exchange_rate) OVER (
           PARTITION BY base_currency, target_currency ORDER BY trade_date) AS rate_index
FROM enriched
