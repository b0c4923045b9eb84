-- uses: enriched
WITH cases AS (
    SELECT *,
           if(abs(exchange_rate - moving_avg_7d) < 1e-12 * exchange_rate,
              0, exchange_rate - moving_avg_7d) AS lever,
           next_rate - moving_avg_7d AS outcome,
           row_number() OVER (PARTITION BY base_currency, target_currency
                              ORDER BY trade_date DESC) <= 20 AS is_test
    FROM enriched
    WHERE nth > 30 AND next_rate IS NOT NULL
), fits AS (
    SELECT base_currency, target_currency, count(*) AS train_cases,
           if(sum(lever ^ 2) = 0, 0.7, least(1, greatest(0, sum(lever * outcome) / sum(lever ^ 2))))
               AS fitted_weight
    FROM cases
    WHERE NOT is_test
    GROUP BY ALL
    HAVING count(*) >= 20
), misses AS (
    SELECT *, abs(fitted_weight * lever - outcome) AS fitted, abs(0.7 * lever - outcome) AS fixed
    FROM fits JOIN cases USING (base_currency, target_currency)
    WHERE is_test
)
SELECT base_currency, target_currency, train_cases, fitted_weight,
       sqrt(avg(if(fitted < 1e-12 * exchange_rate, 0, fitted) ^ 2)) AS test_rmse,
       sqrt(avg(if(fixed < 1e-12 * exchange_rate, 0, fixed) ^ 2)) AS default_rmse
FROM misses
GROUP BY ALL
