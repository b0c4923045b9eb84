-- uses: dated_records
SELECT * FROM dated_records
WHERE trade_date IS NOT NULL AND base_currency IS NOT NULL AND target_currency IS NOT NULL
  AND isfinite(exchange_rate) AND exchange_rate > 0
