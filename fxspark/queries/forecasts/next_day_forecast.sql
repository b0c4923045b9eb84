-- uses: frame
WITH series AS (
    SELECT base_currency, target_currency, list(exchange_rate ORDER BY trade_date DESC) AS rates
    FROM frame
    WHERE target_currency IN ('USD', 'INR', 'AUD', 'GBP', 'SGD', 'JPY')
    GROUP BY ALL
    HAVING count(*) > 30
)
SELECT base_currency, target_currency AS currency, DATE '2024-07-02' AS forecast_date,
       0.7 * rates[1] + 0.3 * list_avg(rates[:7]) AS predicted_rate, rates[1] AS current_rate,
       list_avg(rates[:7]) AS average_7_day, list_avg(rates[:30]) AS average_30_day,
       TIMESTAMP '2024-07-01 00:00:00' AS forecast_timestamp
FROM series
