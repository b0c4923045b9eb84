-- uses: enriched
SELECT base_currency, target_currency, trade_date, exchange_rate,
       lag(exchange_rate) OVER series AS previous_rate, daily_return,
       lag(volatility_30d) OVER series AS previous_volatility,
       daily_return / previous_volatility AS score
FROM enriched
WINDOW series AS (PARTITION BY base_currency, target_currency ORDER BY trade_date)
QUALIFY nth > 30 AND previous_volatility > 0 AND abs(daily_return) > 5 * previous_volatility
