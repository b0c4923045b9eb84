-- uses: segmented
SELECT segment_name, year, quarter, count(DISTINCT target_currency) AS currencies,
       count(DISTINCT (base_currency, target_currency)) AS series_count, count(*) AS quotes,
       avg(daily_return) AS avg_daily_return, avg(volatility_30d) AS avg_volatility
FROM segmented
GROUP BY ALL
