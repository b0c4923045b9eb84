-- uses: volatility_ranking, performance_metrics
WITH figures AS (
    SELECT base_currency, count(*) AS total_records,
           count(DISTINCT target_currency) AS unique_currencies,
           min(trade_date) AS first_date, max(trade_date) AS last_date,
           count(DISTINCT trade_date) AS trading_days, avg(exchange_rate) AS avg_exchange_rate,
           avg(daily_return) AS avg_daily_return, avg(volatility_30d) AS avg_volatility
    FROM frame
    GROUP BY ALL
), best AS (
    SELECT base_currency,
           first(currency ORDER BY round(total_return_percent, 4) DESC, currency) AS currency
    FROM performance_metrics
    GROUP BY ALL
)
SELECT figures.*, target_currency AS most_volatile_currency,
       coalesce(best.currency, 'N/A') AS best_performing_currency
FROM figures JOIN volatility_ranking USING (base_currency) LEFT JOIN best USING (base_currency)
WHERE volatility_rank = 1
