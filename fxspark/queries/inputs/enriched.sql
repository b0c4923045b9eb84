-- uses: quotes
WITH returns AS (
    SELECT *,
           coalesce((exchange_rate - lag(exchange_rate) OVER series)
                    / lag(exchange_rate) OVER series * 100, 0) AS daily_return
    FROM quotes
    WINDOW series AS (PARTITION BY base_currency, target_currency ORDER BY trade_date)
)
SELECT trade_date, base_currency, target_currency, exchange_rate, daily_return,
       avg(exchange_rate) OVER (series ROWS 6 PRECEDING) AS moving_avg_7d,
       avg(exchange_rate) OVER (series ROWS 29 PRECEDING) AS moving_avg_30d,
       coalesce(stddev_samp(daily_return) OVER (series ROWS 29 PRECEDING), 0) AS volatility_30d,
       strftime(trade_date, '%a') AS day_of_week,
       monthname(trade_date) AS month_name,
       quarter(trade_date)::INT AS quarter,
       year(trade_date)::INT AS year,
       month(trade_date)::INT AS month,
       row_number() OVER series AS nth,
       lead(exchange_rate) OVER series AS next_rate
FROM returns
WINDOW series AS (PARTITION BY base_currency, target_currency ORDER BY trade_date)
