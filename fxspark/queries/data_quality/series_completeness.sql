-- uses: quotes
WITH placed AS (
    SELECT *,
           dense_rank() OVER (PARTITION BY base_currency ORDER BY trade_date) AS trading_day,
           row_number() OVER (PARTITION BY base_currency, target_currency ORDER BY trade_date)
           - row_number() OVER (PARTITION BY base_currency, target_currency, exchange_rate
                                ORDER BY trade_date) AS run
    FROM quotes
), measured AS (
    SELECT *,
           coalesce(trading_day - 1 - lag(trading_day) OVER (
               PARTITION BY base_currency, target_currency ORDER BY trade_date), 0) AS gap,
           count(*) OVER (PARTITION BY base_currency, target_currency, exchange_rate, run) AS flat
    FROM placed
)
SELECT base_currency, target_currency,
       min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS quotes,
       sum(gap)::BIGINT AS missing_days, max(gap) AS longest_gap,
       count(*) / (count(*) + sum(gap)) AS completeness, max(flat) AS longest_flat_run
FROM measured
GROUP BY ALL
