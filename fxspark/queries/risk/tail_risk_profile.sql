-- uses: enriched
WITH ranked AS (
    SELECT *,
           row_number() OVER (series ORDER BY daily_return) <= ceil(count(*) OVER series / 20)
               AS in_tail,
           max(exchange_rate) OVER (series ORDER BY trade_date) AS peak,
           (peak - exchange_rate) / peak * 100 AS drawdown
    FROM enriched
    WINDOW series AS (PARTITION BY base_currency, target_currency)
)
SELECT base_currency, target_currency, count(*) AS quotes,
       max(daily_return) FILTER (in_tail) AS var_95,
       avg(daily_return) FILTER (in_tail) AS expected_shortfall_95,
       max(drawdown) AS max_drawdown_percent,
       first(trade_date ORDER BY drawdown DESC, trade_date) AS trough_date
FROM ranked
GROUP BY ALL
HAVING count(*) > 30
