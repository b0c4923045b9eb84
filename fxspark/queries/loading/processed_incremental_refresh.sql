-- uses: stored_and_new_records as dated_records, processed
SELECT * FROM processed
