-- uses: enriched
SELECT base_currency, target_currency, trade_date, exchange_rate,
       lag(trade_date) OVER series AS previous_date,
       lag(exchange_rate) OVER series AS previous_rate, daily_return
FROM enriched
WINDOW series AS (PARTITION BY base_currency, target_currency ORDER BY trade_date)
QUALIFY next_rate IS NULL
