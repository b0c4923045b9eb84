-- uses: dated_records
SELECT quote_date, base_currency, target_currency, exchange_rate, ingested_at,
       CASE WHEN trade_date IS NULL THEN 'BAD_DATE'
            WHEN base_currency IS NULL OR target_currency IS NULL THEN 'MISSING_CODE'
            WHEN exchange_rate IS NULL THEN 'MISSING_RATE'
            WHEN NOT isfinite(exchange_rate) THEN 'NON_FINITE_RATE'
            WHEN exchange_rate <= 0 THEN 'NON_POSITIVE_RATE' END AS reason
FROM dated_records
WHERE reason IS NOT NULL
