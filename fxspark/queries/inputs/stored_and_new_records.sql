-- uses: dated_records as new_records
SELECT *, true AS is_stored FROM stored_rates
UNION ALL BY NAME
SELECT *, false AS is_stored FROM new_records
