-- uses: segmented
WITH cells AS (
    SELECT base_currency, segment_name, target_currency, trade_date,
           coalesce(daily_return, 0) AS daily_return
    FROM (SELECT DISTINCT base_currency, segment_name, target_currency FROM segmented)
    JOIN (SELECT DISTINCT base_currency, segment_name, trade_date FROM segmented)
        USING (base_currency, segment_name)
    LEFT JOIN segmented USING (base_currency, segment_name, target_currency, trade_date)
), baskets AS (
    SELECT base_currency, segment_name,
           count(*) AS trading_days, stddev_samp(mean_return) AS basket_volatility
    FROM (SELECT base_currency, segment_name, trade_date, avg(daily_return) AS mean_return
          FROM cells GROUP BY ALL)
    GROUP BY ALL
), parts AS (
    SELECT base_currency, segment_name, count(*) AS members, avg(own) AS avg_member_volatility
    FROM (SELECT base_currency, segment_name, target_currency, stddev_samp(daily_return) AS own
          FROM cells GROUP BY ALL)
    GROUP BY ALL
)
SELECT base_currency, segment_name, members, trading_days, basket_volatility, avg_member_volatility,
       basket_volatility / nullif(avg_member_volatility, 0) AS risk_ratio
FROM baskets JOIN parts USING (base_currency, segment_name)
