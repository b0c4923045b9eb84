-- uses: enriched
SELECT base_currency, target_currency,
       (row_number() OVER (PARTITION BY base_currency
                           ORDER BY avg(volatility_30d) DESC, target_currency))::INT
           AS volatility_rank,
       avg(volatility_30d) AS avg_volatility,
       max(daily_return) AS max_daily_gain, min(daily_return) AS max_daily_loss
FROM enriched
GROUP BY base_currency, target_currency
QUALIFY volatility_rank <= 10
