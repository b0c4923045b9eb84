-- uses: enriched
SELECT base_currency, target_currency, trade_date, exchange_rate, daily_return, volatility_30d,
       (max(trade_date) OVER (PARTITION BY base_currency) - trade_date)::INT AS days_behind
FROM enriched
WHERE next_rate IS NULL
