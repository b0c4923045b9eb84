-- uses: frame
SELECT base_currency, target_currency,
       count(*) AS exchange_rate_count,
       avg(exchange_rate) AS exchange_rate_mean, stddev_samp(exchange_rate) AS exchange_rate_std,
       min(exchange_rate) AS exchange_rate_min, max(exchange_rate) AS exchange_rate_max,
       median(exchange_rate) AS exchange_rate_median,
       avg(daily_return) AS daily_return_mean, stddev_samp(daily_return) AS daily_return_std,
       min(daily_return) AS daily_return_min, max(daily_return) AS daily_return_max,
       median(daily_return) AS daily_return_median,
       avg(volatility_30d) AS volatility_30d_mean, max(volatility_30d) AS volatility_30d_max,
       stddev_samp(volatility_30d) AS volatility_30d_std, count(*) AS volatility_30d_count
FROM frame
GROUP BY ALL
