-- uses: file_records as raw_rates, valid_records
WITH found AS (
    SELECT file_path, count(*) AS records FROM raw_rates GROUP BY ALL
), usable AS (
    SELECT file_path, count(*) AS records,
           min(trade_date) AS first_date, max(trade_date) AS last_date
    FROM valid_records
    GROUP BY ALL
)
SELECT file_path, is_corrupt,
       coalesce(found.records, 0) AS records, coalesce(usable.records, 0) AS valid_records,
       first_date, last_date
FROM snapshots LEFT JOIN found USING (file_path) LEFT JOIN usable USING (file_path)
