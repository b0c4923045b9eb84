-- uses: frame
SELECT base_currency, trade_date, target_currency AS currency, exchange_rate,
       if(count(*) OVER last_7 = 7, avg(exchange_rate) OVER last_7, NULL) AS rolling_mean_7d,
       if(count(*) OVER last_7 = 7, stddev_samp(exchange_rate) OVER last_7, NULL) AS rolling_std_7d,
       if(count(*) OVER last_30 = 30, avg(exchange_rate) OVER last_30, NULL) AS rolling_mean_30d,
       if(count(*) OVER last_7 = 7, avg(volatility_30d) OVER last_7, NULL)
           AS rolling_volatility_30d,
       daily_return, volatility_30d
FROM frame
WHERE target_currency IN ('USD', 'GBP', 'JPY', 'CAD', 'AUD', 'CHF')
WINDOW last_7 AS (PARTITION BY base_currency, target_currency ORDER BY trade_date
                  ROWS 6 PRECEDING),
       last_30 AS (PARTITION BY base_currency, target_currency ORDER BY trade_date
                   ROWS 29 PRECEDING)
