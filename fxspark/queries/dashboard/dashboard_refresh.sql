-- uses: daily_market_sentiment
SELECT base_currency, trade_date AS latest_date, active_currencies, total_currencies,
       rising AS rising_currencies, sentiment,
       (DATE '2024-07-01' - trade_date)::INT AS days_since_update
FROM daily_market_sentiment
JOIN (SELECT base_currency, max(trade_date) AS trade_date,
             count(DISTINCT target_currency) AS total_currencies
      FROM quotes GROUP BY ALL) USING (base_currency, trade_date)
