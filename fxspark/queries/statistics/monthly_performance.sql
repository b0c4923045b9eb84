-- uses: enriched
SELECT base_currency, year, month, target_currency, avg(exchange_rate) AS avg_rate,
       avg(daily_return) AS avg_daily_return, avg(volatility_30d) AS avg_volatility
FROM enriched
GROUP BY ALL
