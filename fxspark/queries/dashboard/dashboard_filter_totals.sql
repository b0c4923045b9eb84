-- uses: enriched
SELECT grouping(base, target, period)::INT AS rolled_up,
       coalesce(base, '*') AS base_currency, coalesce(target, '*') AS target_currency,
       coalesce(period, '*') AS year_quarter,
       count(*) AS quotes, count(DISTINCT trade_date) AS trading_days,
       avg(daily_return) AS avg_daily_return, avg(volatility_30d) AS avg_volatility
FROM (SELECT base_currency AS base, target_currency AS target, year || '-Q' || quarter AS period,
             trade_date, daily_return, volatility_30d
      FROM enriched)
GROUP BY CUBE (base, target, period)
HAVING count(*) > 0
