-- uses: valid_records
SELECT base_currency, target_currency, trade_date, exchange_rate, ingested_at
FROM valid_records
QUALIFY row_number() OVER (PARTITION BY base_currency, target_currency, trade_date
                           ORDER BY ingested_at DESC, exchange_rate DESC) = 1
