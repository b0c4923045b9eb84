-- uses: frame
SELECT base_currency, trade_date,
       sum(if(target_currency = 'USD', daily_return, 0)) AS "USD",
       sum(if(target_currency = 'GBP', daily_return, 0)) AS "GBP",
       sum(if(target_currency = 'JPY', daily_return, 0)) AS "JPY",
       sum(if(target_currency = 'CAD', daily_return, 0)) AS "CAD",
       sum(if(target_currency = 'AUD', daily_return, 0)) AS "AUD",
       sum(if(target_currency = 'CHF', daily_return, 0)) AS "CHF"
FROM frame
GROUP BY ALL
