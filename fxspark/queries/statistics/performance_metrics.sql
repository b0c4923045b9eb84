-- uses: frame
SELECT base_currency, target_currency AS currency,
       (arg_max(exchange_rate, trade_date) / arg_min(exchange_rate, trade_date) - 1) * 100
           AS total_return_percent,
       arg_min(exchange_rate, trade_date) AS start_rate,
       arg_max(exchange_rate, trade_date) AS end_rate,
       count(*) AS total_days,
       avg(daily_return) AS avg_daily_return, avg(volatility_30d) AS avg_volatility,
       coalesce(avg(daily_return) / nullif(stddev_samp(daily_return), 0), 0) AS sharpe_ratio
FROM frame
GROUP BY ALL
HAVING count(*) > 1
