-- uses: frame
SELECT base_currency, target_currency, trade_date,
       coalesce(frame.daily_return, 0) AS daily_return, frame.daily_return IS NOT NULL AS is_quoted
FROM (SELECT DISTINCT base_currency, target_currency FROM frame)
JOIN (SELECT DISTINCT base_currency, trade_date FROM frame) USING (base_currency)
LEFT JOIN frame USING (base_currency, target_currency, trade_date)
