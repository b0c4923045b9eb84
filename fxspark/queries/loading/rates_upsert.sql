-- uses: stored_and_new_records as dated_records, quotes
WITH history AS (
    SELECT base_currency, target_currency, trade_date,
           first(exchange_rate ORDER BY ingested_at DESC, exchange_rate DESC) AS stored_rate
    FROM valid_records
    WHERE is_stored
    GROUP BY ALL
)
SELECT quotes.*,
       CASE WHEN stored_rate IS NULL THEN 'INSERTED'
            WHEN stored_rate <> exchange_rate THEN 'UPDATED'
            ELSE 'UNCHANGED' END AS merge_action
FROM quotes LEFT JOIN history USING (base_currency, target_currency, trade_date)
