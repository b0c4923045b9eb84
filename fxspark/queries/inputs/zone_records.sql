-- uses: file_records, payload_records
SELECT quote_date, base_currency, target_currency, exchange_rate, ingested_at FROM file_records
UNION ALL
SELECT quote_date, base_currency, target_currency, exchange_rate, ingested_at FROM payload_records
