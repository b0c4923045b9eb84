-- uses: enriched
WITH cases AS (
    SELECT *,
           abs(0.7 * exchange_rate + 0.3 * moving_avg_7d - next_rate) AS miss,
           abs(exchange_rate - next_rate) AS naive_miss,
           if(miss < 1e-12 * exchange_rate, 0, miss) AS blend_error,
           if(naive_miss < 1e-12 * exchange_rate, 0, naive_miss) AS naive_error
    FROM enriched
    WHERE nth > 30 AND next_rate IS NOT NULL
)
SELECT base_currency, target_currency, count(*) AS forecasts,
       avg(blend_error) AS mae, sqrt(avg(blend_error ^ 2)) AS rmse,
       avg(100 * blend_error / next_rate) AS mape_percent, avg(naive_error) AS naive_mae
FROM cases
GROUP BY ALL
