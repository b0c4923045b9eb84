-- uses: file_records as raw_rates, enriched
SELECT (SELECT count(*) FROM snapshots) AS files,
       (SELECT count(*) FROM snapshots WHERE is_corrupt) AS corrupt_files,
       (SELECT count(*) FROM raw_rates) AS raw_records,
       (SELECT count(*) FROM valid_records) AS valid_records,
       (SELECT count(DISTINCT (trade_date, base_currency, target_currency, exchange_rate))
        FROM valid_records) AS distinct_records,
       count(*) AS final_records,
       count(*) FILTER (nth = 1) AS missing_volatility_before,
       count(*) FILTER (volatility_30d IS NULL) AS missing_volatility_after
FROM enriched
