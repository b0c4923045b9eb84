-- uses: enriched
WITH judged AS (
    SELECT *, volatility_30d > 1.5 * avg(volatility_30d) OVER series AS is_high
    FROM enriched
    WINDOW series AS (PARTITION BY base_currency, target_currency)
), numbered AS (
    SELECT *, sum((NOT is_high)::INT) OVER series AS spell
    FROM judged
    WINDOW series AS (PARTITION BY base_currency, target_currency ORDER BY trade_date)
)
SELECT base_currency, target_currency, min(trade_date) AS start_date, max(trade_date) AS end_date,
       count(*) AS quotes, max(volatility_30d) AS peak_volatility,
       bool_or(next_rate IS NULL) AS is_open
FROM numbered
WHERE is_high
GROUP BY base_currency, target_currency, spell
HAVING count(*) >= 5
