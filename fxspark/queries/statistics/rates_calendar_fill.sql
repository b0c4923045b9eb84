-- uses: quotes
WITH spans AS (
    SELECT base_currency, target_currency,
           min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM quotes
    GROUP BY ALL
), days AS (
    SELECT base_currency, target_currency,
           unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS calendar_date
    FROM spans
)
SELECT days.*, exchange_rate, trade_date AS source_date,
       (calendar_date - trade_date)::INT AS age_days
FROM days ASOF JOIN quotes
  ON days.base_currency = quotes.base_currency AND days.target_currency = quotes.target_currency
 AND calendar_date >= trade_date
