-- uses: file_records as raw_rates, valid_records
SELECT DISTINCT base_currency, target_currency, trade_date, exchange_rate FROM valid_records
