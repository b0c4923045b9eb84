-- uses: enriched
SELECT base_currency, target_currency, own.trade_date, own.volatility_30d,
       later.volatility_30d AS future_volatility
FROM enriched AS own JOIN enriched AS later USING (base_currency, target_currency)
WHERE own.nth > 30 AND later.nth = own.nth + 30 AND own.trade_date >= DATE '2024-01-01'
