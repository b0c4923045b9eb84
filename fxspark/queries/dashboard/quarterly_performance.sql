-- uses: enriched
SELECT base_currency, target_currency, year, quarter,
       count(*) AS quotes, avg(daily_return) AS avg_daily_return
FROM enriched
GROUP BY ALL
