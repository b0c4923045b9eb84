-- uses: signals
SELECT base_currency, target_currency, trade_date, if(above, 'BULLISH', 'BEARISH') AS direction,
       exchange_rate, moving_avg_7d, moving_avg_30d
FROM signals
WHERE above <> was_above
