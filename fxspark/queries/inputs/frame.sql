-- uses: enriched
SELECT base_currency, target_currency, trade_date, exchange_rate, daily_return, volatility_30d
FROM enriched
WHERE trade_date >= DATE '2023-01-01'
