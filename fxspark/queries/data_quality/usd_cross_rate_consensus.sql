-- uses: quotes
WITH implied AS (
    SELECT own.target_currency, trade_date,
           own.exchange_rate / if(base_currency = 'USD', 1, usd.exchange_rate) AS rate
    FROM quotes AS own
    LEFT JOIN (FROM quotes WHERE target_currency = 'USD') AS usd USING (base_currency, trade_date)
    WHERE own.target_currency <> 'USD' AND rate IS NOT NULL
), medians AS (
    SELECT target_currency, trade_date, median(rate) AS median_rate FROM implied GROUP BY ALL
)
SELECT target_currency, trade_date, count(*) AS sources, median_rate,
       min(rate) AS min_rate, max(rate) AS max_rate,
       count(*) FILTER (abs(rate - median_rate) > 0.01 * median_rate) AS deviating_sources
FROM implied JOIN medians USING (target_currency, trade_date)
GROUP BY target_currency, trade_date, median_rate
