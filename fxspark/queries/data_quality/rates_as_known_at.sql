-- uses: quotes
WITH known AS (
    SELECT base_currency, target_currency, trade_date, max(ingested_at) AS known_at,
           first(exchange_rate ORDER BY ingested_at DESC, exchange_rate DESC) AS known_rate
    FROM valid_records
    WHERE ingested_at < TIMESTAMP '2024-01-01 00:00:00'
    GROUP BY ALL
)
SELECT base_currency, target_currency, trade_date, known_rate, known_at,
       exchange_rate AS final_rate,
       CASE WHEN known_rate IS NULL THEN 'LATE'
            WHEN known_rate <> exchange_rate THEN 'REVISED'
            ELSE 'SAME' END AS change_kind
FROM quotes LEFT JOIN known USING (base_currency, target_currency, trade_date)
WHERE trade_date < DATE '2024-01-01'
