-- uses: quotes
WITH anchors (horizon, anchor) AS (
    VALUES ('1W', DATE '2024-06-24'), ('1M', DATE '2024-06-01'), ('3M', DATE '2024-04-01'),
           ('1Y', DATE '2023-07-01'), ('YTD', DATE '2023-12-31')
), starts AS (
    SELECT base_currency, target_currency, horizon,
           trade_date AS start_date, exchange_rate AS start_rate
    FROM quotes JOIN anchors ON trade_date <= anchor
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY base_currency, target_currency, horizon)
), ends AS (
    SELECT base_currency, target_currency, trade_date AS end_date, exchange_rate AS end_rate
    FROM quotes
    WHERE trade_date <= DATE '2024-07-01'
    QUALIFY trade_date = max(trade_date) OVER (PARTITION BY base_currency, target_currency)
)
SELECT *, (end_rate - start_rate) / start_rate * 100 AS return_percent
FROM starts JOIN ends USING (base_currency, target_currency)
WHERE start_date <> end_date
