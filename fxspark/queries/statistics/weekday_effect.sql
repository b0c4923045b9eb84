-- uses: enriched
SELECT base_currency, day_of_week, avg(daily_return) AS avg_return,
       avg(volatility_30d) AS avg_volatility, count(*) AS trading_days
FROM enriched
GROUP BY ALL
