-- uses: file_records as raw_rates, processed
SELECT * FROM processed
